"""Pack pieces of tokenised documents into training sequences with little padding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from slotcast.functions.sql import quote
from slotcast.llm.ranking import hash_shard, compute_shard_offsets, with_rank
from slotcast.llm.recutting import iter_placements, plan_with_cuts
from slotcast.llm.rows import small_batches
from slotcast.llm.token_pieces import ID_BYTES
from slotcast.operators.lookup import prepare_join_table, create_local_table
from slotcast.storage import checkpoint

_PLACEMENT_COLUMNS = "length from_rank to_rank skip part first_slot first_sequence per_sequence first_offset".split()


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, max_padding: float = 0.01
) -> DataFrame:
    """Assign each row from ``tokenize_to_pieces`` a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Only the ``length`` histogram is collected to the driver. A cutting-stock solver converts it into packing patterns,
    and the pieces of each length are assigned to the matching slots by rank. Ranks are ordered by a row hash, which
    breaks ties and shuffles the corpus. If packing whole pieces would give a padding fraction above ``max_padding``,
    some are split to fill the gaps, producing multiple rows with their own ``length``, ``start`` and ``ids``.

    Every row gets its own slot, including duplicates and rows with a null id. A length that is null or outside
    1 to ``capacity`` raises an error. Other columns are passed through unless they share a name with an output column.
    """
    row = struct(*map(quote, pieces.columns))
    hashed = pieces.select(
        row.alias("row"),
        coalesce("length", lit(0)).alias("length"),
        xxhash64(
            *(quote(name) for name, dtype in pieces.dtypes if "map<" not in dtype)
        ).alias("draw"),
    )
    with small_batches(pieces.sparkSession):
        hashed = checkpoint(hashed.withColumn("shard", hash_shard(pieces, col("draw"))))
    shard_offsets = checkpoint(compute_shard_offsets(hashed, ["length"]))
    histogram = dict(shard_offsets.groupBy("length").sum("count").collect())
    placements = iter_placements(
        histogram, *plan_with_cuts(histogram, capacity, max_padding)
    )
    placements = create_local_table(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS),
    )
    assigned = (
        with_rank(hashed, shard_offsets, ["length"])
        .join(prepare_join_table(placements), "length")
        .where("rank >= from_rank AND rank < to_rank")
        .selectExpr("*", "first_slot + rank - from_rank AS slot")
    )
    row = col("row")
    slice_offset = col("skip")
    slice_length = col("part")
    for name, value in {
        "length": slice_length,
        "start": row["start"] + slice_offset,
        "ids": slice_ids(row, slice_offset, slice_length),
    }.items():
        row = row.withField(name, value) if name in pieces.columns else row
    row = row.withField("sequence_id", expr("first_sequence + slot DIV per_sequence"))
    row = row.withField("offset", expr("first_offset + slot % per_sequence * part"))
    return assigned.select(row.alias("row")).select("row.*")


def slice_ids(piece: Column, offset: Column, count: Column) -> Column:
    """Return ``count`` token ids from ``offset``, given a struct with binary ``ids`` and a token count ``length``."""
    bytes_per_id = (length(piece["ids"]) / piece["length"]).cast("int")
    return substring(
        piece["ids"],
        offset.cast("int") * bytes_per_id + 1,
        count.cast("int") * bytes_per_id,
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with ``n_tokens`` and ``pieces`` metadata.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    ids = col("ids")
    bytes_per_id = (length("ids") / col("n_tokens")).cast("int")
    padded_ids = rpad(
        ids,
        capacity * bytes_per_id,
        substring(lit(pad_id.to_bytes(ID_BYTES, "little")), 1, bytes_per_id),
    )
    return sequences.withColumn("ids", concatenated_ids).select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
