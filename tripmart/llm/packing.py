"""Pack tokenised documents into fixed-capacity sequences using minimum bin slack.

Documents are split into pieces no longer than a sequence. Each task first fills as many sequences
exactly as its own pieces allow, and those tokens are never shuffled. A global plan then covers the
leftover pieces from all tasks. It depends only on the piece count per length, so its size is
bounded by the capacity regardless of corpus size. Pieces are matched to slots by length and rank.
"""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from pathlib import Path
from struct import pack
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tripmart.llm.tables import sanitize_text
from tripmart.llm.words import chunk_texts
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import materialize_with_stats, spill_to_parquet
from tripmart.operators.running import running_sum

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Limits of the per-task token id cache: number of words, and word length in bytes.
_REMEMBERED_WORDS = 300_000
_REMEMBERED_WORD_BYTES = 40

_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+(?P<marks>[!-/:-@]*)")

# Tokens a task buffers before packing, and pieces per output batch.
_POOLED_TOKENS, _BATCH_PIECES = 1 << 22, 256

# Approximate memory overhead of a buffered piece beyond its ids, measured in tokens.
_PIECE_OVERHEAD_TOKENS = 64


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes


# A packed piece has a `position`, its token offset within input partition `part`. A leftover piece
# instead has a `rank` among that partition's leftovers of the same length.
_SORTED_PIECE = pa.schema(
    (name, pa.binary() if name == "ids" else pa.int64())
    for name in (*_Piece._fields, "position", "rank", "part")
)


class SlotRange(NamedTuple):
    """Planned positions for `pieces` pieces of one length, starting at rank `first_rank`.

    Positions are global token offsets across all sequences. Pieces are laid out in contiguous
    groups of `abreast`, starting at `position` and repeating every `stride` tokens.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    abreast: int
    stride: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and assign every token to exactly one sequence.

    Each output row is a piece: the `ids` of `length` tokens beginning at `start` in a document of
    `doc_tokens` tokens, placed at `offset` in sequence `sequence_id`. Sequences are numbered from 0
    and filled contiguously from offset 0. All but the last leave at most a `max_padding` fraction
    of their capacity unused. Pieces that cannot be packed that tightly may be split once more;
    `max_padding=1` disables this extra split.

    A null or empty text yields only the end token. Every row is packed, including those with null
    or duplicate ids. Placement depends on input order and partitioning. `tokenizer_file` is a JSON
    file for the `tokenizers` library and is only needed on the driver.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    pack_partition = partial(
        _pack_partition, definition=definition, end_id=end_id, capacity=capacity
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    pieces = spill_to_parquet(
        texts.mapInArrow(pack_partition, from_arrow_schema(_SORTED_PIECE))
    )

    # Leftovers of each length form one queue across partitions. Queue 0 holds the packed tokens.
    is_packed = F.isnotnull("position")
    pieces = pieces.withColumn("queue", F.when(is_packed, 0).otherwise(F.col("length")))
    size = F.sum(F.when(is_packed, F.col("length")).otherwise(1)).alias("size")
    partition_offset = running_sum("size", ["queue"], ["part"]) - F.col("size")
    queues = spill_to_parquet(
        pieces.groupBy("queue", "part")
        .agg(size)
        .withColumn("earlier", partition_offset)
    )
    queue_sizes = dict(queues.groupBy("queue").sum("size").collect())
    packed_tokens = queue_sizes.pop(0, 0)
    plan = plan_slots(queue_sizes, capacity, int(max_padding * capacity), packed_tokens)

    def add_partition_offsets(column: str, queue_filter: str) -> DataFrame:
        offsets = materialize_with_stats(queues.where(queue_filter))
        join_keys = {"queue": "queue", "part": "part"}
        filtered = pieces.where(F.isnotnull(column))
        hot_key_config = HotKeyConfig(filtered.select(*join_keys), [column])
        joined = join_lookup(
            filtered, offsets, join_keys, {"earlier": "earlier"}, hot=hot_key_config
        )
        return joined.select(
            *_Piece._fields, (F.col(column) + F.col("earlier")).alias(column)
        )

    leftovers = _assign_planned_positions(
        add_partition_offsets("rank", "queue > 0"), plan
    )
    return _split_at_sequence_boundaries(
        add_partition_offsets("position", "queue = 0").unionByName(leftovers), capacity
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each `sequence_id` with its `ids`, padded to `capacity`, and its `piece_lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, capacity * ID_BYTES, F.lit(_serialize_ids([pad_id]))
    ).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids, F.col("pieces.length").alias("piece_lengths")
    )


def plan_slots(
    counts: Mapping[int, int], capacity: int, max_slack: int, position: int = 0
) -> list[SlotRange]:
    """Plan slots for all pieces, starting at `position`, from the piece count per length.

    Pieces that would leave more than `max_slack` tokens of a sequence unused are concatenated at
    the end.
    """
    plan, assigned = [], Counter()
    for pattern, repeats in plan_window_patterns(counts, capacity, max_slack):
        slot_start = position
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            plan.append(
                SlotRange(
                    length,
                    assigned[length],
                    repeats * per_sequence,
                    slot_start,
                    per_sequence,
                    capacity,
                )
            )
            slot_start += per_sequence * length
            assigned[length] += repeats * per_sequence
        position += repeats * capacity
    for length, remaining in sorted((Counter(counts) - assigned).items(), reverse=True):
        plan.append(SlotRange(length, assigned[length], remaining, position, 1, length))
        position += remaining * length
    return plan


def plan_window_patterns(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that leave at most `max_slack` tokens unused, with repeat counts.

    Each pattern is the best fit that includes the longest remaining piece, and repeats while enough
    pieces remain. A length with no fit within `max_slack` is skipped.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        pattern = find_best_fit_window(remaining, lengths, capacity)
        if capacity - sum(pattern.elements()) > max_slack:
            lengths.pop()
            continue
        repeats = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        yield pattern, repeats
        for length, per_sequence in pattern.items():
            remaining[length] -= repeats * per_sequence
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]


def find_best_fit_window(
    counts: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> Counter:
    """Return piece counts by length for the fullest window that includes a longest piece.

    `lengths` lists the available lengths in ascending order. This solves subset sum with a bitset:
    bit `n` of `sums` is set if the lengths tried so far can add up to `n`. Longer pieces are tried
    first to save the short ones for later gaps.
    """
    longest = lengths[-1]
    remaining_capacity = capacity - longest
    sums = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, remaining_capacity)]):
        history.append((length, sums))
        available = min(
            counts[length] - (length == longest), remaining_capacity // length
        )
        group_size = 1
        while available > 0:
            sums |= sums << min(group_size, available) * length & capacity_mask
            available = available - group_size
            group_size = 2 * group_size
        if sums >> remaining_capacity:
            break
    pattern = Counter([longest])
    total = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


class _CachingEncoder(dict):
    """Encode UTF-8 text as serialized token ids, with a per-word cache.

    A tokenizer that marks word ends and drops whitespace encodes each word independently, so most
    of a text can be served from the cache. An uncached Latin word is normalised with a per-letter
    translation table derived from the tokenizer and passed directly to its model. If this does not
    reproduce the tokenizer's output on a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._by_word = False
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            normalizer
            and pre_tokenizer
            and getattr(self._model, "end_of_word_suffix", None)
        ):
            self._spelling = {
                code_point: pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(chr(code_point))
                )[0][0]
                for code_point in range(256)
                if _LATIN_WORD.fullmatch(chr(code_point))
            }
            letters = "".join(map(chr, self._spelling))
            probe = f" It's\ta  probe,\n\nof 2 lines?! {letters} ".encode()
            self._by_word = self._whole(probe) == self._word_by_word(probe)

    def __missing__(self, word: bytes) -> bytes:
        if not (latin_match := _LATIN_WORD.fullmatch(word.decode())):
            ids = self._whole(word)
        elif punctuation_length := len(latin_match["marks"]):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            tokens = self._model.tokenize(latin_match.string.translate(self._spelling))
            ids = _serialize_ids([token.id for token in tokens])
        if len(self) < _REMEMBERED_WORDS and len(word) <= _REMEMBERED_WORD_BYTES:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return self._word_by_word(text) if self._by_word else self._whole(text)

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: bytes) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    pieces = _pieces(batches, _CachingEncoder(definition.value), end_id, capacity)
    rows = _pack_exact_fits(pieces, capacity)
    partition_id = TaskContext.get().partitionId()
    while batch_rows := [
        (*piece, *placement, partition_id)
        for piece, *placement in islice(rows, _BATCH_PIECES)
    ]:
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), _SORTED_PIECE)


def _pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: _CachingEncoder,
    end_id: int,
    capacity: int,
) -> Iterator[_Piece]:
    end_bytes = _serialize_ids([end_id])
    for batch in batches:
        for first_row, texts in chunk_texts(batch["text"].cast(pa.large_binary())):
            doc_ids = batch["doc_id"].slice(first_row, len(texts)).to_pylist()
            for doc_id, text in zip(doc_ids, texts.to_pylist(), strict=True):
                ids = encoder.encode(text) + end_bytes
                num_tokens = len(ids) // ID_BYTES
                for start in range(0, num_tokens, capacity):
                    piece_ids = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                    yield _Piece(
                        doc_id, num_tokens, start, len(piece_ids) // ID_BYTES, piece_ids
                    )


def _pack_exact_fits(
    pieces: Iterator[_Piece], capacity: int
) -> Iterator[tuple[_Piece, int | None, int | None]]:
    """Yield each piece with its position if packed without slack, or its leftover rank if not."""
    position, ranks = 0, Counter()
    for pool in _pool_by_length(pieces, capacity):
        counts = {length: len(bucket) for length, bucket in pool.items()}
        for pattern, repeats in plan_window_patterns(counts, capacity, max_slack=0):
            for length in repeats * list(pattern.elements()):
                yield pool[length].pop(), position, None
                position += length
        for length, leftovers in pool.items():
            for piece in leftovers:
                yield piece, None, ranks[length]
                ranks[length] += 1


def _pool_by_length(
    pieces: Iterator[_Piece], capacity: int
) -> Iterator[dict[int, list[_Piece]]]:
    """Yield bounded pools of pieces grouped by length. Full-length pieces bypass the buffer."""
    pool, buffered_tokens = defaultdict(list), 0
    for piece in pieces:
        if piece.length == capacity:
            yield {capacity: [piece]}
            continue
        pool[piece.length].append(piece)
        buffered_tokens += piece.length + _PIECE_OVERHEAD_TOKENS
        if buffered_tokens >= _POOLED_TOKENS:
            yield pool
            pool, buffered_tokens = defaultdict(list), 0
    yield pool


def _assign_planned_positions(pieces: DataFrame, plan: list[SlotRange]) -> DataFrame:
    """Replace each piece's `rank` with its planned `position`."""
    slot_schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    slots = pa.Table.from_pylist([row._asdict() for row in plan], slot_schema)
    joined = pieces.join(
        F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length"
    )
    indexed = joined.withColumn("nth", F.col("rank") - F.col("first_rank"))
    position = F.expr(
        "position + nth div abreast * stride + nth % abreast * length AS position"
    )
    return indexed.where("nth >= 0 AND nth < pieces").select(*_Piece._fields, position)


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    head_length = F.least("length", capacity - F.col("position") % capacity)
    segments = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    segment_offset = F.col("skipped")
    segment_length = F.col("taken")
    split_pieces = pieces.select("*", F.inline(segments)).where(segment_length > 0)
    return split_pieces.select(
        "doc_id",
        (F.col("start") + segment_offset).alias("start"),
        segment_length.alias("length"),
        F.substring(
            "ids", segment_offset * ID_BYTES + 1, segment_length * ID_BYTES
        ).alias("ids"),
        "doc_tokens",
        F.expr(f"(position + skipped) div {capacity}").alias("sequence_id"),
        ((F.col("position") + segment_offset) % capacity).alias("offset"),
    )
