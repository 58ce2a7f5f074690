"""Test BPE and token stores against the reference tokenizer, and check that range coding is lossless.

The random texts and corrupt files are synthetic test data.
"""

import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, token_files
from tallyhouse.llm.range_coder import (
    MAX_VOCABULARY_SIZE,
    IDS_PER_STRIP,
    decode_block,
    encode_block,
)
from tallyhouse.llm.storage import CorruptDataError
from tallyhouse.llm.tables import BYTE_BPE, WORD_BPE
from tallyhouse.llm.tokenizer import (
    CachingTokenizer,
    broadcast_tokenizer,
    get_tokenizer_path,
)
from tests.frames import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose

# Fragments that affect how adjacent text is normalised or split.
FRAGMENTS = [
    *"aabsStTdlre'''   .,!?-%\0\n\t012é×ßĠøŉ中̖́  　\x85\x1f각Σİ\U0001f956",
    *["<|endoftext|>", "<|startoftext|>", "<|", "the", " and", "'ll", "ing"],
]


def jumble(seed, num_fragments):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


def ids_of(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(path):
    return CachingTokenizer(Path(path).read_text(encoding="utf-8"))


class TestEncoding:
    @pytest.mark.parametrize("cache_bits", [4, 21])
    def test_word_cache_does_not_change_token_ids(self, path, library, cache_bits):
        tokenizer = CachingTokenizer(Path(path).read_text(encoding="utf-8"), cache_bits)
        texts = [
            *filter(None, EDGE_CASE_TEXTS),
            "",
            prose(1, 2000),
            *(jumble(seed, seed % 40) for seed in range(3000)),
        ]
        for _ in range(3):
            actual = tokenizer.encode([text.encode() for text in texts])
            assert [ids.tolist() for ids in actual] == [
                ids_of(library, text) for text in texts
            ]

    @pytest.mark.parametrize(
        "text",
        [
            jumble(1, 20_000),
            prose(1, 2000),
            prose(2, 1000).replace(" ", ""),
            "a" * 5001,
            "ab" * 2000 + "'" * 1001 + "s" + " " * 3001 + "1" * 999,
            "e" + "̖" * 3000 + "́",
            "<|endoftext|>" * 500,
        ],
        ids=[
            "jumble",
            "prose",
            "no spaces",
            "one letter",
            "runs",
            "combining marks",
            "special tokens",
        ],
    )
    def test_merged_leaves_match_full_text_encoding(self, library, tokenizer, text):
        for leaf_bytes in (97, 1500):
            leaves = list(bpe.split_into_leaves(text.encode(), leaf_bytes))
            segments = [
                bpe.EncodedSegment(leaf.decode(), ids)
                for leaf, ids in zip(leaves, tokenizer.encode(leaves))
            ]
            assert max(map(len, leaves)) <= leaf_bytes
            assert bpe.merge_leaves(segments, tokenizer).ids.tolist() == ids_of(
                library, text
            )

    def test_merging_prose_reencodes_only_near_the_boundary(
        self, tokenizer, monkeypatch
    ):
        segments = [
            bpe.EncodedSegment(text, tokenizer.encode_one(text))
            for text in (prose(1, 5000), prose(2, 5000))
        ]
        reencoded_texts = []
        encode_one = tokenizer.encode_one
        monkeypatch.setattr(
            tokenizer,
            "encode_one",
            lambda text: reencoded_texts.append(text) or encode_one(text),
        )
        bpe.merge_leaves(segments, tokenizer)
        assert sum(map(len, reencoded_texts)) <= 1024

    def test_encoded_and_decoded_rows_match_reference_tokenizer(
        self, spark, path, library
    ):
        rows = [
            *make_edge_case_rows(),
            *[(None, jumble(2, 900))] * 2,
            (None, jumble(3, 900)),
        ]
        actual_df = bpe.encode(
            documents(spark, rows), path, leaf_bytes=1000, with_decoded=True
        )
        expected_ids = [(doc_id, ids_of(library, text)) for doc_id, text in rows]
        assert to_multiset(actual_df) == to_multiset(
            (
                doc_id,
                len(ids),
                pack_token_ids(ids),
                library.decode(ids, skip_special_tokens=False),
            )
            for doc_id, ids in expected_ids
        )

    def test_handles_nulls_unknown_ids_and_empty_input(self, spark, path, library):
        df = documents(
            spark,
            [(1, None), (2, b""), (None, pack_token_ids([70, 2**31, 71]))],
            "doc_id long, ids binary",
        )
        assert to_multiset(bpe.decode(df, path)) == to_multiset(
            [(1, None), (2, ""), (None, library.decode([70, 2**31, 71]))]
        )
        assert bpe.encode(documents(spark, []), path).isEmpty()

    def test_rejects_tokenizer_without_pre_tokenizer(self, spark, path, tmp_path):
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "pre_tokenizer": None
        }
        (tmp_path / "other.json").write_text(json.dumps(config))
        with pytest.raises(ValueError, match="splits texts into words"):
            broadcast_tokenizer(spark, str(tmp_path / "other.json"))


class TestRangeCoder:
    RANDOM = np.random.default_rng(0)
    COUNT = 24 * IDS_PER_STRIP + 17

    def bits_per_id(self, ids, vocabulary_size=50_000):
        ids = np.array(ids, np.uint32)
        encoded = encode_block(ids, vocabulary_size)
        assert np.array_equal(decode_block(encoded, len(ids), vocabulary_size), ids)
        return 8 * len(encoded) / len(ids)

    @pytest.mark.parametrize("count", [1, 2, 3, IDS_PER_STRIP, IDS_PER_STRIP + 1])
    def test_short_sequences_round_trip(self, count):
        self.bits_per_id(self.RANDOM.integers(5, size=count), vocabulary_size=5)

    def test_random_ids_round_trip_after_long_run_at_max_vocabulary_size(self):
        random_ids = self.RANDOM.integers(
            MAX_VOCABULARY_SIZE, size=(300, IDS_PER_STRIP)
        )
        random_ids[:, :200] = 7
        self.bits_per_id(random_ids.ravel(), MAX_VOCABULARY_SIZE)

    def test_compression_uses_every_context_order(self):
        skewed_ids = self.RANDOM.choice(
            64, self.COUNT, p=[0.5, 0.25, *[0.25 / 62] * 62]
        )
        first_order_ids = np.arange(self.COUNT) % 50
        second_order_ids = [0, 1]
        while len(second_order_ids) < self.COUNT:
            second_order_ids.append(sum(second_order_ids[-2:]) % 25)
        assert self.bits_per_id(skewed_ids) < 3.6
        assert self.bits_per_id(first_order_ids) < 0.5
        assert self.bits_per_id(second_order_ids) < 0.7

    def test_rejects_out_of_vocabulary_ids(self):
        with pytest.raises(ValueError, match="below the vocabulary"):
            encode_block(np.uint32([70_000]), 50_000)


class TestTokenStore:
    def test_documents_round_trip_in_doc_id_order(self, spark, tmp_path):
        path = get_tokenizer_path(BYTE_BPE)
        rows = [*make_edge_case_rows(), *[(300 - n, prose(n, 30)) for n in range(20)]]
        reference_tokenizer = Tokenizer.from_file(path)
        token_files.write_tokens(
            documents(spark, rows),
            str(tmp_path),
            path,
            end_id=2,
            shard_ids=500,
            block_ids=50_000,
        )
        stored = token_files.read_tokens(spark, str(tmp_path)).collect()
        stored.sort(key=lambda row: row.start)
        expected = [
            (doc_id, pack_token_ids([*ids_of(reference_tokenizer, text), 2]))
            for doc_id, text in rows
        ]
        assert to_multiset((row.doc_id, row.ids) for row in stored) == to_multiset(
            expected
        )
        assert [row.doc_id for row in stored] == [
            *sorted(row[0] for row in rows if row[0] is not None),
            None,
            None,
        ]
        assert [row.start for row in stored] == [
            0,
            *accumulate(row.n_tokens for row in stored[:-1]),
        ]
        assert token_files.read_manifest(spark, str(tmp_path)).count() > 4

    def test_read_ignores_orphaned_shards_and_fails_on_corruption(
        self, spark, tmp_path
    ):
        token_files.write_tokens(
            documents(spark, [(1, "text")]),
            str(tmp_path),
            get_tokenizer_path(BYTE_BPE),
            end_id=2,
        )
        (shard,) = (tmp_path / "shards").iterdir()
        shard.with_stem("abandoned").write_bytes(shard.read_bytes())
        assert token_files.read_tokens(spark, str(tmp_path)).count() == 1
        shard.write_bytes(shard.read_bytes()[:-1])
        with pytest.raises(PySparkException, match="wrong checksum"):
            token_files.read_tokens(spark, str(tmp_path)).count()

    def test_blocks_are_encoded_independently(self):
        ids = np.arange(2000, dtype=np.uint32) % 70
        assert token_files.pack_shard([(1, ids)], 100, block_ids=1000).endswith(
            encode_block(ids[1000:], 100)
        )

    def test_detects_corruption_at_every_byte_offset(self):
        content = token_files.pack_shard(
            [(1, np.uint32([5, 6, 5, 2])), (None, np.uint32([2]))], 100, block_ids=3
        )
        for offset, value in enumerate(content):
            with pytest.raises(CorruptDataError):
                token_files.unpack_shard(
                    content[:offset] + bytes([value ^ 1]) + content[offset + 1 :]
                )

    def test_empty_store_is_readable_and_cannot_be_overwritten(self, spark, tmp_path):
        args = documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_BPE)
        token_files.write_tokens(*args, end_id=2)
        assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
        with pytest.raises(FileExistsError):
            token_files.write_tokens(*args, end_id=2)
