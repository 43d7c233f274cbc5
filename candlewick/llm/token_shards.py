"""Write a corpus as binary shards of token ids, in training order.

Document tokens are concatenated into one stream and split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a slot, and each shard stores a range of slots at a fixed
stride. A trainer reads the shards sequentially and can resume at any slot with a single seek.
"""

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from candlewick.llm import arrays
from candlewick.llm.corpus import mul_div_floor, exclusive_cumsum, salt_hot_keys
from candlewick.llm.feistel import FeistelPermutation
from candlewick.llm.tokenizer import Tokenizer
from candlewick.session import (
    materialize,
    get_shuffle_partitions,
    shuffles_released,
    repartition_across_cores,
    written_out,
)
from candlewick.sources.file_tasks import resolve_file_system, new_file
from candlewick.sources.folders import Location, work_folder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 4096
# Number of passes the stream makes over the corpus. Duplicate rows are spread across passes.
_STREAM_PASSES = 8
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Saved as `layout.json` once all shards are written."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: int
    vocabulary_sha256: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, position = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:07d}.bin", position * self.stride


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    waves: int = 2,
) -> ShardLayout:
    """Tokenize each `text` once, without truncation, and write the shards to a new `folder`.

    The output depends only on the rows, `key` and the sizes, not on row order or partitioning.
    Shards are written in `waves` rounds. More waves need less disk space for shuffle files, but
    each one scans the tokens again. Use `read_index` to look up the documents in each sequence.

    Every row ends with the end-of-text id, which is the only token of a null or empty text and
    also pads the last sequence. Long texts span multiple sequences. Duplicate rows are kept and
    placed far apart, and `doc_id` may be null or non-unique. Empty input produces no shards. Other
    columns are ignored.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError("lengths and counts must be at least 1")
    spark = docs.sparkSession
    target = Location(spark, folder)
    target.make_new_folder()
    with work_folder(spark) as work_dir:
        stream, total_tokens = _build_token_stream(
            docs, tokenizer, key, f"{work_dir}/tokens"
        )
        layout = ShardLayout(
            total_tokens,
            sequence_length,
            sequences_per_shard,
            tokenizer.dtype,
            tokenizer.end_of_text,
            key,
            hashlib.sha256(tokenizer.ranks).hexdigest(),
        )
        shards_per_wave = max(-(-layout.shards // waves), 1)
        for start in range(0, max(layout.shards, 1), shards_per_wave):
            index = _write_shards(
                stream, layout, target.absolute(), range(start, start + shards_per_wave)
            )
            with shuffles_released(spark):
                index.write.mode("append").parquet(f"{folder}/index")
    Location(spark, f"{folder}/layout.json").create_text(json.dumps(asdict(layout)))
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    return ShardLayout(
        **json.loads(Location(spark, f"{folder}/layout.json").read_text())
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each sequence's `slot`, stream position, file location and documents."""
    return spark.read.parquet(f"{folder}/index")


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the `slot` and raw `tokens` of every sequence, starting at `first_slot`."""
    layout = read_layout(spark, folder)
    shards = spark.range(first_slot // layout.sequences_per_shard, layout.shards)
    read_fn = partial(
        _read_shards, layout, Location(spark, folder).absolute(), first_slot
    )
    return shards.mapInArrow(read_fn, "slot long, tokens binary")


def _build_token_stream(
    docs: DataFrame, tokenizer: Tokenizer, key: int, folder: str
) -> tuple[DataFrame, int]:
    """Return each row's `doc_id`, `tokens` and stream offset `start`, and the total token count.

    Within a pass (`lap`), rows are ordered by a keyed hash (`turn`). Its leading bits select a
    bucket (`run`) that a single task lays out independently. There are a few buckets per task,
    and a prefix sum of their token counts gives each bucket's start offset.
    """
    spark = docs.sparkSession
    text = coalesce(make_valid_utf8("text"), lit(""))
    hashed = docs.select("doc_id", text.alias("text")).withColumn(
        "turn", xxhash64(lit(key), "doc_id", "text")
    )
    hashed = salt_hot_keys(hashed, "doc_id", "turn")
    run_bits = (8 * get_shuffle_partitions(spark)).bit_length()
    duplicate_idx = (
        row_number().over(Window.partitionBy("run", "turn").orderBy("doc_id")) - 1
    )
    ordered = (
        repartition_across_cores(
            hashed.withColumn("run", shiftright("turn", 64 - run_bits)), "run"
        )
        .withColumn("lap", duplicate_idx % _STREAM_PASSES)
        .sortWithinPartitions("run", "lap", "turn", "doc_id")
        .select("doc_id", "run", "lap", "text")
    )
    schema = (
        f"{ordered.drop('text').schema.toDDL()}, tokens binary, count long, place long"
    )
    with shuffles_released(spark):
        encoded = ordered.mapInArrow(partial(_tokenize_batches, tokenizer), schema)
        encoded = written_out(encoded, "zstd", folder)
    aggregations = F.min("place").alias("first"), F.sum("count").alias("sum")
    run_totals = materialize(encoded.groupBy("lap", "run").agg(*aggregations))
    shift = exclusive_cumsum("sum", Window.orderBy("lap", "run")) - col("first")
    run_shifts = broadcast(run_totals.select("lap", "run", shift.alias("shift")))
    stream = encoded.join(run_shifts, ["lap", "run"]).select(
        "doc_id", "tokens", (col("place") + col("shift")).alias("start")
    )
    return stream, run_totals.agg(zeroifnull(F.sum("sum"))).first()[0]


def _tokenize_batches(
    tokenizer: Tokenizer, batches: arrays.RecordBatches
) -> arrays.RecordBatches:
    """Tokenize each row, adding its token `count` and its offset within the task as `place`."""
    total_tokens = 0
    for batch, counts in tokenizer.encode(batches):
        offsets = total_tokens + arrays.lengths_to_offsets(counts)
        total_tokens = offsets[-1]
        with_counts = batch.append_column("count", pa.array(counts))
        yield with_counts.append_column("place", pa.array(offsets[:-1]))


def _write_shards(
    stream: DataFrame, layout: ShardLayout, folder: str, shards: range
) -> DataFrame:
    """Return the index rows for `shards`. Evaluating them writes the shards, one range per task."""
    id_type = stream.schema["doc_id"].dataType
    segments = stream.mapInArrow(
        partial(_split_at_sequence_boundaries, layout, shards),
        f"slot long, start long, doc_id {id_type.simpleString()}, tokens binary",
    )
    index_schema = pa.schema(
        [
            ("slot", pa.int64()),
            ("sequence", pa.int64()),
            ("file", pa.string()),
            ("byte_offset", pa.int64()),
            ("n_tokens", pa.int32()),
            ("tokens_crc32", pa.int64()),
            ("doc_ids", pa.list_(to_arrow_type(id_type))),
            ("doc_starts", pa.list_(pa.int32())),
        ]
    )
    num_tasks = min(len(shards), get_shuffle_partitions(stream.sparkSession))
    shard = expr(f"slot div {layout.sequences_per_shard}") - shards.start
    return (
        segments.repartitionById(
            num_tasks,
            mul_div_floor(shard, lit(num_tasks), lit(len(shards))).cast("int"),
        )
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            partial(_write, layout, folder, index_schema),
            from_arrow_schema(index_schema),
        )
    )


def _split_at_sequence_boundaries(
    layout: ShardLayout, shards: range, batches: arrays.RecordBatches
) -> arrays.RecordBatches:
    """Split documents at sequence boundaries and keep the segments whose slot is in `shards`."""
    seq_len = layout.sequence_length
    permutation = FeistelPermutation(layout.sequences, layout.key)
    for batch in batches:
        data, byte_offsets = arrays.flatten_bytes(batch["tokens"])
        token_ids = data.view(layout.dtype)
        offsets = byte_offsets // token_ids.itemsize
        starts = batch["start"].to_numpy()
        first_seq = starts // seq_len
        last_seq = (starts + np.diff(offsets) - 1) // seq_len
        doc_idx = np.repeat(np.arange(len(batch)), last_seq - first_seq + 1)
        sequences = arrays.ranges(first_seq, last_seq - first_seq + 1)
        segment_starts = np.maximum(sequences * seq_len, starts[doc_idx])
        boundaries = np.append(
            offsets[doc_idx] + segment_starts - starts[doc_idx], len(token_ids)
        )
        slots = permutation.slots(sequences)
        segments = {
            "slot": slots,
            "start": segment_starts,
            "doc_id": batch["doc_id"].take(doc_idx),
            "tokens": arrays.to_binary_array(token_ids, boundaries).cast(pa.binary()),
        }
        shard = slots // layout.sequences_per_shard
        yield pa.record_batch(segments).filter(
            (shard >= shards.start) & (shard < shards.stop)
        )


def _write(
    layout: ShardLayout, folder: str, index: pa.Schema, batches: arrays.RecordBatches
) -> arrays.RecordBatches:
    fs, base_path = resolve_file_system(folder)
    seq_len = layout.sequence_length
    per_shard = layout.sequences_per_shard
    padding = np.full(seq_len, layout.end_of_text, layout.dtype)

    def write_and_index() -> Iterator[tuple]:
        by_slot = arrays.iter_sorted_groups(batches)
        for shard, sequences in groupby(
            by_slot, lambda sequence: sequence[0] // per_shard
        ):
            with new_file(
                fs, f"{base_path}/{layout.locate(shard * per_shard)[0]}"
            ) as stream:
                for slot, (starts, doc_ids, segments) in sequences:
                    num_tokens = sum(map(len, segments)) // padding.itemsize
                    data = b"".join([*segments, padding[num_tokens:]])
                    stream.write(data)
                    location = (slot, starts[0] // seq_len, *layout.locate(slot))
                    doc_starts = [start % seq_len for start in starts]
                    yield *location, num_tokens, zlib.crc32(data), list(
                        doc_ids
                    ), doc_starts

    return arrays.to_record_batches(write_and_index(), index)


def _read_shards(
    layout: ShardLayout, folder: str, first_slot: int, batches: arrays.RecordBatches
) -> arrays.RecordBatches:
    fs, base_path = resolve_file_system(folder)
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        slot = max(shard * layout.sequences_per_shard, first_slot)
        file_name, offset = layout.locate(slot)
        with fs.open_input_file(f"{base_path}/{file_name}") as file:
            file.seek(min(offset, file.size()))
            while data := file.read(_SEQUENCES_PER_BATCH * layout.stride):
                boundaries = np.arange(0, len(data) + 1, layout.stride)
                tokens = arrays.to_binary_array(
                    np.frombuffer(data, np.uint8), boundaries
                ).cast(pa.binary())
                yield pa.record_batch(
                    {"slot": slot + np.arange(len(tokens)), "tokens": tokens}
                )
                slot += len(tokens)
