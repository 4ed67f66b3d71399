"""Corpus-wide exact and fuzzy line deduplication.

Near duplicates are found with a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007): lines within edit distance k become equal after deleting at most k characters from each.

1. Deduplicate exact matches by fingerprint, keeping the first occurrence. Partial aggregation handles skew: even
   a line that makes up a third of the corpus is shuffled only once per task.
2. Filter candidates by segment. After k edits, at least one of a line's k + 1 segments is unchanged, so a line
   that shares no segment with another has no near duplicate and its variants need not be shuffled.
3. Hash all deletion variants of the remaining lines and join on the variant hash.
4. Verify the edit distance of each candidate pair on the actual text, and drop the later line.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickmere.llm.columns import WHITE_SPACE, WORD, prefix_scan
from tickmere.llm.tables import checkpoint_and_maybe_broadcast, stored

REMOVAL_COUNTS = ("n_lines", "n_exact_repeats", "n_near_repeats")

_DOCUMENT_KEY = ["doc", "version"]
_POSITION_KEY = [*_DOCUMENT_KEY, "line_no"]
_MAX_ID = 2**63 - 1
_BLOCK_CHARS = 32


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20, *, counts: bool = True
) -> DataFrame:
    """Remove every line within ``max_edits`` character edits of an earlier line, even one that is itself removed.

    ``docs`` must have an integer ``doc_id`` and a ``text`` column. Lines are split on line feeds, ordered by
    ``doc_id`` and position, and trimmed for comparison. Lines shorter than ``min_chars`` must match exactly,
    because a single edit can change their meaning. A line of n characters has about n ** ``max_edits``
    variants, so values above 1 are only practical for short lines.

    Returns every input row with its text deduplicated and its other columns unchanged. If ``counts`` is true, adds
    or overwrites ``n_lines`` (lines containing a word), ``n_exact_repeats`` and ``n_near_repeats``. Blank lines and
    null or empty texts are preserved. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and all get the same result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    doc_key_cols = [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc"),
        xxhash64("text").alias("version"),
    ]
    lines = _explode_lines(docs.select(*doc_key_cols, "text"))
    first_lines = stored(_first_occurrences(lines, max_edits, min_chars), "first-lines")
    candidates = lines.join(
        checkpoint_and_maybe_broadcast(_find_candidate_lines(first_lines)),
        _POSITION_KEY,
        "left_semi",
    )
    near_duplicates = _find_near_duplicates(
        stored(candidates.withColumn("line_key", xxhash64("line")), "suspect-lines"),
        max_edits,
    )

    positions = first_lines.select(
        *_DOCUMENT_KEY, col("line_no").alias("first")
    ).unionByName(
        near_duplicates.select(*_DOCUMENT_KEY, col("line_no").alias("near")),
        allowMissingColumns=True,
    )
    positions_by_doc = positions.groupBy(_DOCUMENT_KEY).agg(
        collect_list("first").alias("first"), collect_set("near").alias("near")
    )
    # Materialise first: joining directly to the aggregation would stop AQE from splitting skewed partitions.
    positions_by_doc = stored(positions_by_doc, "kept-lines")
    keyed_docs = docs.select(*doc_key_cols, struct("*").alias("row"))
    return _rebuild_documents(
        keyed_docs.join(positions_by_doc.hint("shuffle_hash"), _DOCUMENT_KEY, "left"),
        counts,
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into trimmed lines with their positions, dropping lines that contain no word."""
    exploded = texts.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return exploded.filter(_has_word(col("line"))).withColumn(
        "line", btrim("line", lit(WHITE_SPACE))
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD)


def _first_occurrences(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first position and ``segments`` hashes (null if shorter than ``min_chars``).

    The deduplication key combines the line hash and the segment hashes, giving at least 128 bits.
    """
    segments = {f"segment_{n}": key for n, key in enumerate(_segment_keys(max_edits))}
    hashed = lines.withColumn("n_chars", length("line")).withColumns(
        {"line": xxhash64("line"), **segments}
    )
    first_lines = hashed.groupBy("line", "n_chars", *segments).agg(
        F.min(struct(*_POSITION_KEY)).alias("place")
    )
    return first_lines.select(
        "place.*", when(col("n_chars") >= min_chars, array(*segments)).alias("segments")
    )


def _segment_keys(max_edits: int) -> list[Column]:
    """Hash each substring that could match a whole segment of a near duplicate of equal or shorter length.

    The shift ranges follow Li et al., "Pass-Join" (2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        other_length = col("n_chars") - length_diff
        offsets = [
            floor(other_length.cast("long") * n / (max_edits + 1)).cast("int")
            for n in range(max_edits + 2)
        ]
        for segment_idx in range(max_edits + 1):
            n_remaining = max_edits - segment_idx
            for shift in range(
                max(-segment_idx, length_diff - n_remaining),
                min(segment_idx, length_diff + n_remaining) + 1,
            ):
                substring = substr(
                    "line",
                    offsets[segment_idx] + shift + 1,
                    offsets[segment_idx + 1] - offsets[segment_idx],
                )
                keys.append(xxhash64(other_length, lit(segment_idx), substring))
    return keys


def _find_candidate_lines(first_lines: DataFrame) -> DataFrame:
    """Return the positions of distinct lines that share a segment hash with another line."""
    keys = first_lines.select(
        *_POSITION_KEY, explode(array_distinct("segments")).alias("segment")
    )
    shared_segments = (
        keys.groupBy("segment").count().filter("count > 1").select("segment")
    )
    return (
        keys.join(
            checkpoint_and_maybe_broadcast(shared_segments), "segment", "left_semi"
        )
        .select(_POSITION_KEY)
        .distinct()
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier line. ``lines`` must be distinct."""
    positioned_lines = lines.select(
        "line_key", "line", struct(*_POSITION_KEY).alias("place")
    )
    # The lines are distinct, so line length and alphabet size bound the size of each window partition.
    variants = _deletion_variants(lines.select("line_key", "line"), max_edits)
    shared_variants = variants.withColumn(
        "n", count("*").over(Window.partitionBy("variant"))
    ).filter("n > 1")
    members = shared_variants.join(positioned_lines.drop("line"), "line_key").select(
        "variant",
        "place",
        size("gaps").alias("n_gaps"),
        explode(_subsets(_number_duplicate_gaps("gaps"))).alias("common"),
    )
    members = stored(members, "shared-variants")

    # A gap (deletion position) shared by two lines is one substitution; any other is an insertion or deletion. Lines
    # with the same gap count and shared gaps are therefore equivalent matches, so join only to the earliest of them.
    equivalent_lines = members.groupBy(
        "variant", "common", col("n_gaps").alias("n_other_gaps")
    )
    pairs = (
        members.join(
            equivalent_lines.agg(F.min("place").alias("earlier")), ["variant", "common"]
        )
        .filter(
            f"earlier < place AND n_gaps + n_other_gaps - size(common) <= {max_edits:d}"
        )
        .select("place", "earlier")
        .distinct()
        .join(
            positioned_lines.selectExpr("place AS earlier", "line AS other"), "earlier"
        )
        .join(positioned_lines, "place")
    )
    trimmed_pairs = _strip_common_prefix_and_reverse(
        _strip_common_prefix_and_reverse(pairs)
    )
    # As a filter, this predicate would be pushed into the join and its subexpressions evaluated many times.
    verified = when(levenshtein("line", "other", max_edits) >= 0, array("place"))
    return trimmed_pairs.select(inline(verified))


def _deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant obtained by deleting up to ``max_edits`` characters from each line.

    ``gaps`` holds the position of each deletion, as the number of remaining characters that precede it.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = lines.repartition(n_partitions, "line_key").withColumn(
        "gaps", array().cast("array<int>")
    )
    hash_dfs = [
        variants.select(
            "line_key",
            _hash_of_blocks(_split_blocks(col("line"))).alias("variant"),
            "gaps",
        )
    ]
    for _ in range(max_edits):
        hash_dfs.append(_hashes_after_deletion(variants))
        variants = _texts_after_deletion(variants)
    return reduce(DataFrame.unionByName, hash_dfs)


def _texts_after_deletion(variants: DataFrame) -> DataFrame:
    gap = col("gap")
    deletions = variants.withColumn(
        "gap", explode(sequence(_last_gap(), length("line")))
    ).filter(gap < length("line"))
    remaining_text = concat(F.left("line", gap), substr("line", gap + 2))
    return deletions.select(
        "line_key",
        remaining_text.alias("line"),
        array_append("gaps", gap).alias("gaps"),
    )


def _hashes_after_deletion(variants: DataFrame) -> DataFrame:
    """Hash every variant produced by one more deletion, in constant time per variant.

    A text's hash is the XOR of its block hashes. Blocks before the deletion come from the original text and blocks
    after it from the text shifted left by one character, so only one block needs rehashing.
    """
    with_blocks = variants.withColumns(
        {
            "own": _split_blocks(col("line")),
            "moved": _split_blocks(substr("line", lit(2))),
        }
    )
    hash_deltas = transform(
        arrays_zip("own", "moved"),
        lambda pair, n: _block_hash(pair.own, n).bitwiseXOR(_block_hash(pair.moved, n)),
    )
    with_prefix_xor = with_blocks.withColumns(
        {"all_moved": _hash_of_blocks("moved"), "swaps": prefix_scan(hash_deltas, _xor)}
    )
    blocks = with_prefix_xor.select(
        "line_key",
        "gaps",
        "all_moved",
        posexplode(arrays_zip("own", "moved", "swaps")).alias("n", "block"),
    )
    n = col("n")
    block = col("block")
    offset = col("offset")
    other_blocks_hash = (
        col("all_moved").bitwiseXOR(block.swaps).bitwiseXOR(_block_hash(block.own, n))
    )
    deletions = blocks.withColumn("others", other_blocks_hash).withColumn(
        "offset", explode(sequence(lit(0), length(block.own) - 1))
    )
    gap = n * _BLOCK_CHARS + offset
    edited_block = concat(F.left(block.own, offset), substr(block.moved, offset + 1))
    variant_hash = col("others").bitwiseXOR(_block_hash(edited_block, n))
    return deletions.filter(gap >= _last_gap()).select(
        "line_key",
        variant_hash.alias("variant"),
        array_append("gaps", gap).alias("gaps"),
    )


def _last_gap() -> Column:
    return coalesce(array_max("gaps"), lit(0))


def _split_blocks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def _block_hash(block: Column, n: Column) -> Column:
    """Hash the nth block of a text. A null or empty block hashes to 0."""
    return xxhash64(n, coalesce(block, lit(""))).bitwiseXOR(xxhash64(n, lit("")))


def _hash_of_blocks(blocks: Column | str) -> Column:
    return aggregate(transform(blocks, _block_hash), lit(0).cast("long"), _xor)


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _number_duplicate_gaps(gaps_col: str) -> Column:
    """Number duplicate values in a sorted gap array so that every element is unique."""
    return transform(
        gaps_col,
        lambda gap, n: struct(
            gap.alias("gap"), (n - array_position(gaps_col, gap)).alias("n")
        ),
    )


def _subsets(values: Column) -> Column:
    def extend_subsets(subsets: Column, value: Column) -> Column:
        return concat(
            subsets, transform(subsets, lambda subset: array_append(subset, value))
        )

    return aggregate(values, array(F.slice(values, 1, 0)), extend_subsets)


def _strip_common_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip the common leading blocks of ``line`` and ``other`` and reverse the rest, preserving edit distance."""
    blocks_equal = zip_with(
        _split_blocks(col("line")),
        _split_blocks(col("other")),
        lambda left, right: left.eqNullSafe(right),
    )
    start = (
        greatest(array_position(blocks_equal, False), lit(1)) - 1
    ) * _BLOCK_CHARS + 1
    reversed_suffixes = {
        name: reverse(substr(name, col("start"))) for name in ("line", "other")
    }
    return pairs.withColumn("start", start.cast("int")).withColumns(reversed_suffixes)


def _rebuild_documents(annotated_docs: DataFrame, counts: bool) -> DataFrame:
    """Rebuild each ``row``, keeping blank lines and ``first`` occurrences that are not ``near`` duplicates."""
    lines = col("lines")
    empty_array = array().cast("array<int>")
    blank_indices = array_compact(
        transform(lines, lambda line, n: when(~_has_word(line), n))
    )
    split_docs = annotated_docs.withColumn(
        "lines", split("row.text", "\n")
    ).withColumns(
        {
            "blank": blank_indices,
            "first": coalesce("first", empty_array),
            "near": coalesce("near", empty_array),
        }
    )
    retained_indices = sort_array(concat(array_except("first", "near"), "blank"))
    updates = {
        "text": array_join(transform(retained_indices, lambda n: get(lines, n)), "\n")
    }
    if counts:
        n_lines = coalesce(array_size(lines) - array_size("blank"), lit(0)).cast("long")
        updates |= dict(
            zip(
                REMOVAL_COUNTS,
                (n_lines, n_lines - size("first"), size("near").cast("long")),
            )
        )
    with_updates = split_docs.select(
        "row", *[value.alias(name) for name, value in updates.items()]
    )
    updated_row = reduce(
        lambda row, name: row.withField(name, col(name)), updates, col("row")
    )
    return with_updates.select(updated_row.alias("row")).select("row.*")
