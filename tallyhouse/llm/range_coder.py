"""Token id compression using a range coder driven by an adaptive mixture of context models.

Every block starts from a fresh model, so it can be decoded independently. The probability of the next
id is a weighted sum of three predictions:

- order 0: each id's frequency in the block so far,
- order 1: the id that most recently followed the previous id,
- order 2: the id that most recently followed the previous two ids.

The weights adapt online to favour the more accurate predictions. Decoding is sequential because each
id is the context for the next. To vectorise it, a block is split into strips that are coded in lockstep,
one id per strip per step. Each strip has its own coder range, and all strips update one shared model.
The model uses only integer arithmetic, so it is deterministic across machines.
"""

import numpy as np

MAX_VOCABULARY_SIZE = 1 << 20
IDS_PER_STRIP = 512

_ID_BITS = MAX_VOCABULARY_SIZE.bit_length() - 1
_PRECISION_BITS = 31
_WEIGHT_BITS = 12
_INITIAL_WEIGHTS = (3584, 256, 256)
# Even at this weight, order 0 gives nonzero probability mass to every id in the largest vocabulary.
_MIN_WEIGHT = 32
# Each weight update samples about this many strips. The current weights count as _WEIGHT_SMOOTHING extra samples.
_WEIGHT_UPDATE_STRIPS = 128
_WEIGHT_SMOOTHING = 64
# Order 0 gives each id a base frequency of 1 and distributes this much more per id in proportion to the counts.
_FREQUENCY_INCREMENT = 12
_ORDER_2_BITS = 16
_ORDER_2_MIXER = 40503
_STRIP_LENGTH_DTYPE = np.dtype("<u2")
_WORD_DTYPE = np.dtype("<u4")
_WORD_BITS = np.uint64(32)
_MIN_RANGE = np.uint64(1 << 32)


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode a non-empty block as each strip's length in 32-bit words, followed by the words themselves."""
    if not ids.max() < vocabulary_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"ids must lie below the vocabulary size, which may be at most {MAX_VOCABULARY_SIZE}"
        )
    n_strips, n_steps = _compute_block_shape(len(ids))
    padded = np.pad(ids, (0, n_strips * n_steps - len(ids)), mode="edge").reshape(
        n_strips, n_steps
    )
    model = _MixtureModel(n_strips, vocabulary_size)
    encoder = _Encoder(n_strips)
    for step_ids in padded.T:
        encoder.narrow(*model.learn(step_ids.astype(np.int64)))
    return encoder.finish()


def decode_block(encoded: bytes, n_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode a block of ``n_ids`` token ids produced by ``encode_block``."""
    n_strips, n_steps = _compute_block_shape(n_ids)
    model = _MixtureModel(n_strips, vocabulary_size)
    decoder = _Decoder(encoded, n_strips)
    ids_by_step = np.empty((n_steps, n_strips), np.uint32)
    for step in range(n_steps):
        ids_by_step[step] = ids = model.find(decoder.target())
        decoder.narrow(*model.learn(ids))
    return ids_by_step.T.ravel()[:n_ids]


def _compute_block_shape(n_ids: int) -> tuple[int, int]:
    n_strips = -(-n_ids // IDS_PER_STRIP)
    return n_strips, -(-n_ids // n_strips)


class _MixtureModel:
    """Adaptive probability distribution over each strip's next id.

    Intervals are laid out in id order. An id's interval width is the mass of its order-0 frequency
    (``_tickets``), plus the order-1 and order-2 masses when those models predict it (``_guesses``).
    """

    def __init__(self, n_strips: int, vocabulary_size: int):
        self._weights = np.array(_INITIAL_WEIGHTS)
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._steps = 0
        # Successor id per context. The high bits hold a timestamp, so the largest entry is the most recent.
        self._followers = np.zeros(vocabulary_size, np.int64), np.zeros(
            1 << _ORDER_2_BITS, np.int64
        )
        self._times = np.arange(n_strips) << _ID_BITS
        self._voters = slice(None, None, -(-n_strips // _WEIGHT_UPDATE_STRIPS))
        self._predict(np.zeros(n_strips, np.int64), np.zeros(n_strips, np.int64))

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets.

        Subtracting the order-1 and order-2 masses reduces the search to an order-0 table lookup.
        """
        (prediction1, prediction2), (mass1, mass2) = self._guesses, self._guess_masses
        in_order = prediction1 <= prediction2
        start1 = (
            self._tickets_below.take(prediction1) * self._ticket_mass
            + ~in_order * mass2
        )
        start2 = (
            self._tickets_below.take(prediction2) * self._ticket_mass + in_order * mass1
        )
        context_mass = (target - start1).clip(0, mass1) + (target - start2).clip(
            0, mass2
        )
        if self._ticket_holders is None:
            ids = np.arange(
                len(self._tickets), dtype=np.min_scalar_type(len(self._tickets))
            )
            self._ticket_holders = ids.repeat(self._tickets)
        return self._ticket_holders.take(
            (target - context_mass) // self._ticket_mass
        ).astype(np.int64)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model for the next step."""
        start = self._tickets_below.take(ids) * self._ticket_mass
        masses = [self._tickets.take(ids) * self._ticket_mass]
        for prediction, mass in zip(self._guesses, self._guess_masses):
            start += (prediction < ids) * mass
            masses.append((prediction == ids) * mass)
        width = masses[0] + masses[1] + masses[2]

        # One expectation-maximisation step: reweight each order by its share of the observed ids' mass.
        posteriors = (
            np.stack([mass[self._voters] for mass in masses]) << _WEIGHT_BITS
        ) // width[self._voters]
        smoothed_counts = _WEIGHT_SMOOTHING * self._weights + posteriors.sum(1)
        self._weights = np.maximum(
            smoothed_counts // (_WEIGHT_SMOOTHING + posteriors.shape[1]), _MIN_WEIGHT
        )
        np.add.at(self._counts, ids, 1)
        self._steps += 1
        self._times += len(ids) << _ID_BITS
        for successors, context in zip(self._followers, self._contexts):
            np.maximum.at(successors, context, self._times | ids)
        self._predict(self._contexts[0], ids)
        return start, width

    def _predict(self, second_last_ids: np.ndarray, last_ids: np.ndarray) -> None:
        # Rebuild the order-0 frequency table each time the number of ids seen doubles.
        if self._steps.bit_count() <= 1:
            self._tickets = 1 + self._counts * (
                _FREQUENCY_INCREMENT * len(self._counts)
            ) // max(self._steps * len(last_ids), 1)
            self._tickets_below, self._ticket_holders = (
                np.append(0, self._tickets.cumsum()),
                None,
            )
        mass0, *self._guess_masses = (
            self._weights << _PRECISION_BITS
        ) // self._weights.sum()
        self._ticket_mass = mass0 // self._tickets_below[-1]
        self._contexts = last_ids, (last_ids * _ORDER_2_MIXER + second_last_ids) & (
            (1 << _ORDER_2_BITS) - 1
        )
        self._guesses = [
            table.take(context) & (MAX_VOCABULARY_SIZE - 1)
            for table, context in zip(self._followers, self._contexts)
        ]


class _Encoder:
    """One 64-bit range encoder per strip. Emits 32 bits at a time and propagates carries at the end."""

    def __init__(self, n_strips: int):
        self._low = np.zeros(n_strips, np.uint64)
        self._range = ~self._low
        self._carry = np.zeros(n_strips, np.bool_)
        self._output: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        """Narrow each strip's range to the given interval."""
        unit = self._range >> np.uint64(_PRECISION_BITS)
        offset = unit * start.view(np.uint64)
        self._low += offset
        self._carry |= self._low < offset
        self._range = unit * width.view(np.uint64)
        self._shift_out(np.flatnonzero(self._range < _MIN_RANGE))

    def finish(self) -> bytes:
        """Flush the encoder, propagate carries and return the encoded block."""
        for _ in range(2):
            self._shift_out(np.arange(len(self._low)))
        strip_indices, words, carries = map(np.concatenate, zip(*self._output))
        sort_order = np.argsort(
            strip_indices.astype(np.min_scalar_type(len(self._low))), kind="stable"
        )
        words = words[sort_order]
        carry_indices = np.flatnonzero(carries[sort_order]) - 1
        while len(carry_indices):
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0] - 1
        return (
            np.bincount(strip_indices).astype(_STRIP_LENGTH_DTYPE).tobytes()
            + words.tobytes()
        )

    def _shift_out(self, strip_indices: np.ndarray) -> None:
        low = self._low[strip_indices]
        self._output.append(
            (
                strip_indices,
                (low >> _WORD_BITS).astype(_WORD_DTYPE),
                self._carry[strip_indices],
            )
        )
        self._low[strip_indices] = low << _WORD_BITS
        self._range[strip_indices] <<= _WORD_BITS
        self._carry[strip_indices] = False


class _Decoder:
    """Range decoder that mirrors the encoder, tracking each strip's code value as an offset from its lower bound."""

    def __init__(self, encoded: bytes, n_strips: int):
        lengths = np.frombuffer(encoded, _STRIP_LENGTH_DTYPE, n_strips)
        self._words = np.frombuffer(encoded, _WORD_DTYPE, offset=lengths.nbytes)
        strip_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        self._code = (
            self._words[strip_offsets].astype(np.uint64) << _WORD_BITS
            | self._words[strip_offsets + 1]
        )
        self._next = strip_offsets + 2
        self._range = ~np.zeros(n_strips, np.uint64)

    def target(self) -> np.ndarray:
        """Return each code value's position in its range, scaled to the model's intervals."""
        self._unit = self._range >> np.uint64(_PRECISION_BITS)
        return (self._code // self._unit).view(np.int64)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        """Narrow each strip's range to the interval containing its target."""
        self._code -= self._unit * start.view(np.uint64)
        self._range = self._unit * width.view(np.uint64)
        strip_indices = np.flatnonzero(self._range < _MIN_RANGE)
        word_offsets = self._next[strip_indices]
        self._code[strip_indices] = (
            self._code[strip_indices] << _WORD_BITS | self._words[word_offsets]
        )
        self._range[strip_indices] <<= _WORD_BITS
        self._next[strip_indices] = word_offsets + 1
