"""Validate the named corpus queries on the sample tables against their SQL, brute-force results, or held-out rows."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tallyhouse.catalog import get_module_queries
from tallyhouse.definitions import sql_definition
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.tables import BYTE_BPE, WORD_BPE
from tallyhouse.llm.tokenizer import get_tokenizer_path
from tallyhouse.plans.scratch import materialize
from tests.comparison import assert_matches_sql

QUERIES = list(get_module_queries(queries).values())
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def result(spark, medium_tables):
    """Run the queries concurrently, because a single small query leaves most cores idle."""

    def run_query(query):
        df = query(spark, medium_tables)
        assert not UNSCALABLE_OPERATORS.search(
            df._jdf.queryExecution().executedPlan().toString()
        )
        return materialize(df)

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def per_document(result, medium_tables):
    def join_with_documents(query):
        result_pdf = result(query).toPandas()
        assert sorted(result_pdf.doc_id) == list(documents_pdf.doc_id)
        return documents_pdf.merge(result_pdf, on="doc_id")

    documents_pdf = pd.read_parquet(f"{medium_tables}/documents.parquet").sort_values(
        "doc_id"
    )
    return join_with_documents


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return tokenizer, [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
    ]


def assign_folds(pdf, num_folds):
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    "query", list(filter(sql_definition, QUERIES)), ids=lambda query: query.__name__
)
def test_query_matches_sql_definition(result, medium_tables, query):
    assert_matches_sql(result(query), sql_definition(query), medium_tables)


def test_source_mix_stays_within_one_block_of_target_shares(per_document):
    blocks = (
        per_document(queries.source_mix)
        .query("selected")
        .drop_duplicates("slot")
        .sort_values("slot")
    )
    assert list(blocks.slot) == list(range(len(blocks)))
    target_counts = np.outer(blocks.slot + 1, blocks.groupby("source_y").weight.first())
    assert (pd.get_dummies(blocks.source_y).cumsum() - target_counts).abs().max(
        axis=None
    ) < 1


def test_language_detection_accuracy_on_held_out_documents(per_document):
    pdf = per_document(queries.document_languages)
    assert (
        pdf.held_out.equals(assign_folds(pdf, 4) == 2) and pdf.score.between(0, 1).all()
    )
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    per_document, medium_tables
):
    pdf = per_document(queries.toxicity_scores)
    assert (
        pdf.held_out.equals(assign_folds(pdf, 5) == 0)
        and (pdf.predicted == (pdf.score >= 0.5)).all()
    )
    held_out_pdf = pdf[pdf.held_out].merge(
        pd.read_parquet(f"{medium_tables}/labels.parquet")
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


def test_token_store_matches_reference_tokenizer(per_document):
    pdf = per_document(queries.token_store)
    ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in encode_with_reference_tokenizer(BYTE_BPE, pdf.text)[1]
    ]
    assert list(zip(pdf.n_tokens, pdf.ids_crc32)) == [
        (len(tokens), zlib.crc32(tokens)) for tokens in ids
    ]
    assert list(pdf.start) == list(pdf.n_tokens.cumsum() - pdf.n_tokens)


def test_bpe_round_trip_matches_reference_tokenizer(per_document):
    pdf = per_document(queries.bpe_round_trip)
    tokenizer, ids = encode_with_reference_tokenizer(WORD_BPE, pdf.text)
    texts = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert list(pdf.ids_sha256) == [
        hashlib.sha256(np.array(tokens, "<u4")).hexdigest() for tokens in ids
    ]
    assert list(pdf.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]


def test_nearest_neighbour_recall_against_brute_force(result, medium_tables):
    vectors = (
        pd.read_parquet(f"{medium_tables}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.apply(pd.Series)
    )
    scores = vectors.astype(float) @ vectors[vectors.index % 20 == 0].astype(float).T
    expected = {
        (query_id, vec_id)
        for query_id in scores
        for vec_id in scores[query_id].drop(query_id).nlargest(20).index
    }
    actual = result(queries.embedding_neighbours).toPandas()
    assert len(actual) == len(expected) and len(
        expected & set(zip(actual.query_id, actual.vec_id))
    ) >= 0.93 * len(expected)


def test_cli_runs_query(spark, small_tables, tmp_path):
    main(["source_mix", small_tables, "--output", f"{tmp_path}/mix"])
    assert len(pd.read_parquet(tmp_path / "mix")) == len(
        pd.read_parquet(f"{small_tables}/documents.parquet")
    )
