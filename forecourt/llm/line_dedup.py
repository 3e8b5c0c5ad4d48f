"""Exact and near-duplicate line removal using a set-similarity join (PPJoin; Xiao et al., 2008).

A line's tokens are its distinct word shingles. With tokens sorted by ascending frequency, two similar lines must
share one near the start (prefix filter), have enough tokens left from that position (positional filter), and be of
similar size (length filter). The candidate pairs that pass are then verified. Only DataFrame functions are used.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.frames import (
    digest,
    materialize_with_cleanup,
    unwrap_rows,
    wrap_rows,
)
from forecourt.llm.similarity import SimilaritySettings
from forecourt.operators.joins import ROWS_PER_SALT, attach_group_stats, salted_lookup

_DOC = ["doc_order", "doc_hash"]
_PLACE = [*_DOC, "number"]
# The prefilter extends each prefix by this many tokens and requires as many more shared tokens, so that one or two
# common phrases are not enough to make a line a join candidate.
_EXTRA_TOKENS = 2
# The most frequent tokens in a sample of the rows are not shuffled by token, which avoids skew without changing the
# result. Any other token accounts for less than about a thousandth of the postings.
_HOT_TOKENS = 1000
_PROBED_SHARE = 0.01


def deduplicate_lines(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Remove from ``text`` every line that is similar to an earlier line, even if that line is also removed.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. Words are lowercased and
    split on ASCII whitespace. A line shorter than the shingle width forms a single token, and a width of 1 compares
    plain sets of words. Adds ``n_lines`` and ``removed_lines``, the zero-based indices of the removed lines.

    Blank lines are always kept, and a null text stays null with no lines. Every row is returned. Rows with the same
    id and text count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    doc_order = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    rows = wrap_rows(docs, doc_order=doc_order, doc_hash=xxhash64("text"))
    first_seen = _find_first_occurrences(rows).join(
        materialize_with_cleanup(_find_candidate_lines(rows, similarity)), "tag", "left"
    )
    first_seen = materialize_with_cleanup(first_seen.select("place.*", "suspect"))
    sets = _build_token_sets(rows, first_seen.filter("suspect"), similarity.width)
    retained_lines = first_seen.join(
        find_near_duplicate_sets(sets, similarity.fraction).select("place.*"),
        _PLACE,
        "left_anti",
    )

    retained_by_doc = retained_lines.groupBy(*_DOC).agg(
        sort_array(collect_list("number")).alias("kept")
    )
    empty_array = array().cast("array<int>")
    joined = rows.join(retained_by_doc, _DOC, "left").withColumns(
        {"lines": _split_lines(), "kept": coalesce("kept", empty_array)}
    )
    num_lines = array_size("lines")
    text = array_join(transform("kept", lambda idx: get("lines", idx)), "\n")
    return unwrap_rows(
        joined,
        text=when(num_lines.isNotNull(), text),
        n_lines=coalesce(num_lines, lit(0)),
        removed_lines=coalesce(
            array_except(sequence(lit(0), num_lines - 1), "kept"), empty_array
        ),
    )


def find_near_duplicate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``place`` of each ``tokens`` set whose Jaccard similarity to an earlier set is at least ``threshold``.

    One match is enough, so each set is first compared with only two leaders per prefix token: the earliest set with
    that token, and the set with the fewest rarer tokens. This resolves a cluster of near-duplicates in linear time.
    Only the unmatched sets are then compared with all earlier sets that pass the filters.
    """
    sets = materialize_with_cleanup(
        sets.withColumns(
            {"line": monotonically_increasing_id(), "size": F.size("tokens")}
        )
    )
    entry = struct("place", "line", "size", "rest").alias("entry")
    prefixes = materialize_with_cleanup(
        _build_rare_prefixes(sets, threshold).select("token", entry)
    )
    min_rank_entry = F.min(struct(expr("entry.size - entry.rest"), "entry"))["entry"]
    postings = attach_group_stats(
        prefixes,
        ["token"],
        leaders=array(F.min("entry"), min_rank_entry),
        length=count("*"),
    )
    postings = materialize_with_cleanup(postings.filter("length > 1"))

    leader_pairs = postings.select(
        col("entry").alias("later"), explode("leaders").alias("earlier")
    )
    leader_matches = materialize_with_cleanup(
        _verify_candidates(leader_pairs, sets, threshold)
    )

    # The leader pass fully covers posting lists of length two. Salt longer lists and replicate probes to every salt.
    postings = postings.filter("length > 2").withColumn(
        "salts", ceil(col("length") / ROWS_PER_SALT)
    )
    index = postings.selectExpr(
        "token", "pmod(hash(entry.line), salts) AS salt", "entry AS earlier"
    )
    probes = postings.withColumn("line", col("entry.line")).join(
        leader_matches, "line", "left_anti"
    )
    probes = probes.selectExpr(
        "token", "explode(sequence(0, salts - 1)) AS salt", "entry AS later"
    )
    probe_matches = _verify_candidates(
        probes.join(index, ["token", "salt"]), sets, threshold
    )
    return sets.join(leader_matches.union(probe_matches), "line", "left_semi").select(
        "place"
    )


def _build_rare_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix tokens, rarest first, with ``rest``: the number of tokens from that position onward.

    Tokens that occur in only one set sort first, but are omitted because they cannot produce a match.
    """
    postings = _salt_hot_tokens(
        sets, lambda rows: rows.select("line", explode("tokens").alias("token"))
    )
    hot_counts = postings.groupBy(when(col("hot"), col("token")).alias("token")).count()
    frequency = coalesce("count", count("*").over(Window.partitionBy("meeting")))
    with_frequency = postings.join(broadcast(hot_counts), "token", "left").withColumn(
        "frequency", frequency
    )
    # A set's tokens are spread across partitions, so map-side aggregation would not reduce the shuffle.
    by_line = with_frequency.filter("frequency > 1").repartition("line").groupBy("line")
    shared_tokens = by_line.agg(
        collect_list(struct("frequency", "token")).alias("shared")
    )
    prefix_length = (
        F.size("shared") - _ceil_fraction(threshold, col("size")) + 1
    ).cast("int")
    prefix = posexplode(F.slice(sort_array("shared")["token"], 1, prefix_length)).alias(
        "rarer", "token"
    )
    return (
        shared_tokens.join(sets, "line")
        .filter(prefix_length > 0)
        .select("place", "line", "size", F.size("shared").alias("rest"), prefix)
        .withColumn("rest", col("rest") - col("rarer"))
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``line`` of each ``later`` prefix entry whose set matches that of its ``earlier`` candidate."""
    later, earlier = col("later"), col("earlier")
    sizes = later["size"], earlier["size"]
    min_overlap = _ceil_fraction(threshold / (1 + threshold), sizes[0] + sizes[1])
    length_filter = least(*sizes) >= _ceil_fraction(threshold, greatest(*sizes))
    positional_filter = least(later["rest"], earlier["rest"]) >= min_overlap
    pairs = materialize_with_cleanup(
        candidates.filter(
            length_filter & positional_filter & (earlier["place"] < later["place"])
        )
        .select(
            later["line"].alias("line"),
            earlier["line"].alias("other"),
            min_overlap.alias("needed"),
        )
        .distinct()
    )
    earlier_sets = (
        pairs.groupBy("other")
        .count()
        .join(sets.selectExpr("line AS other", "tokens AS other_tokens"), "other")
    )
    joined = salted_lookup(pairs, earlier_sets, ["other"], "count").join(sets, "line")
    return joined.filter(
        F.size(array_intersect("tokens", "other_tokens")) >= col("needed")
    ).select("line")


def _find_first_occurrences(rows: DataFrame) -> DataFrame:
    """Return the ``place`` of the first occurrence of each distinct non-blank line, and of every blank line."""
    position = struct(*_PLACE)
    has_words = (F.ascii("line") > ord(" ")) | col("line").rlike(r"\S")
    lines = rows.select(*_DOC, posexplode(_split_lines()).alias("number", "line"))
    hashed = lines.select(
        digest("line").alias("id"),
        position.alias("place"),
        when(~has_words, position).alias("blank"),
    )
    first_seen = hashed.groupBy("id.high", "id.low", "blank").agg(
        F.min("place").alias("place")
    )
    return first_seen.select(_line_tag(col("high")), "place")


def _find_candidate_lines(rows: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the ``tag`` of each line that may match a different line. The join can skip sorting other lines' tokens."""
    postings = _salt_hot_tokens(
        rows, partial(_build_prefix_postings, similarity=similarity)
    )
    # This is by far the largest shuffle and sort, so pack must_share and hot into the tag's unused low byte.
    packed = postings.selectExpr(
        "meeting", "tag | must_share * 2 | if(hot, 1, 0) AS mark"
    )
    token_window = Window.partitionBy("meeting")
    is_shared = expr("mark & 1 = 1") | (
        F.min("mark").over(token_window) != F.max("mark").over(token_window)
    )
    counts = (
        packed.withColumn("shared", is_shared)
        .filter("shared")
        .groupBy(expr("mark & ~1 AS mark"))
        .count()
    )
    return (
        counts.filter("count * 2 >= mark & 255")
        .select(_line_tag(col("mark")), lit(True).alias("suspect"))
        .distinct()
    )


def _build_prefix_postings(
    rows: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each line's prefix tokens with ``must_share``, the minimum overlap with a matching line's prefix.

    The prefix filter is valid for any token order. Ordering tokens by their first word needs no frequency counts,
    and only the prefix tokens have to be built: those that start with one of the line's longest words.
    """
    num_shingles = _shingle_count(similarity.width)
    threshold = similarity.fraction
    prefix_length = (
        num_shingles - _ceil_fraction(threshold, num_shingles) + 1 + _EXTRA_TOKENS
    ).cast("int")
    min_overlap = least(
        _ceil_fraction(threshold, F.size("starts")), lit(1 + _EXTRA_TOKENS)
    ).alias("must_share")
    # Long words rarely repeat, so the head of the sorted array almost always has enough distinct words.
    head = array_distinct(
        F.slice("ordered", 1, prefix_length + shiftright(prefix_length, 1))
    )
    start_words = when(F.size("head") > prefix_length, col("head")).otherwise(
        array_distinct("ordered")
    )
    return (
        rows.select(explode(_split_lines()).alias("line"))
        .select(_line_tag(digest("line")["high"]), _words(_length_biased_hash))
        .withColumn("ordered", sort_array(F.slice("words", 1, num_shingles)))
        .withColumn("head", head)
        .withColumn("starts", start_words)
        .select(
            "tag", "words", min_overlap, get("starts", prefix_length).alias("beyond")
        )
        .select(
            "*", posexplode(F.slice("words", 1, num_shingles)).alias("start", "word")
        )
        .filter("(word >= beyond) IS NOT TRUE")
        .select(
            "tag",
            "must_share",
            _shingle_hash(col("start"), similarity.width).alias("token"),
        )
    )


def _salt_hot_tokens(
    rows: DataFrame, build_postings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return postings with a ``hot`` flag for frequent tokens and a ``meeting`` shuffle key salted only for those.

    Almost all shingles occur once, so map-side aggregation would be expensive and would not reduce the shuffle.
    """
    sample_counts = (
        build_postings(rows.sample(_PROBED_SHARE, seed=0)).groupBy("token").count()
    )
    hot_tokens = materialize_with_cleanup(
        sample_counts.orderBy(desc("count"), "token")
        .limit(_HOT_TOKENS)
        .selectExpr("token", "true AS hot")
    )
    postings = build_postings(rows).join(broadcast(hot_tokens), "token", "left")
    return postings.withColumn(
        "meeting", expr("if(hot, xxhash64(*, spark_partition_id()), token)")
    )


def _build_token_sets(rows: DataFrame, positions: DataFrame, width: int) -> DataFrame:
    """Return the ``place`` and ``tokens`` of the lines at the given positions."""
    line_numbers = positions.groupBy(*_DOC).agg(collect_list("number").alias("numbers"))
    # Select lines before exploding, otherwise each row would carry a copy of its whole document.
    selected_lines = transform(
        "numbers",
        lambda idx: struct(idx.alias("number"), get("lines", idx).alias("line")),
    )
    starts = sequence(lit(0), _shingle_count(width) - 1)
    return (
        rows.join(line_numbers, _DOC)
        .select(*_DOC, _split_lines().alias("lines"), "numbers")
        .select(*_DOC, inline(selected_lines))
        .select(struct(*_PLACE).alias("place"), _words(lambda word: xxhash64(word)))
        .select(
            "place",
            array_distinct(
                transform(starts, lambda start: _shingle_hash(start, width))
            ).alias("tokens"),
        )
    )


def _line_tag(line_hash: Column) -> Column:
    """Return the line's key for prefiltering: its hash with the low byte cleared."""
    return line_hash.bitwiseAND(~255).alias("tag")


def _split_lines() -> Column:
    return split("row.text", "\n")


def _words(hash_fn: Callable[[Column], Column]) -> Column:
    """Split ``line`` into lowercase words and hash each one."""
    # Splitting on a plain space avoids regex matching.
    needs_regex = greatest(*(col("line").contains(char) for char in "\t\v\f\r"))
    words = when(needs_regex, split(lower("line"), r"\s")).otherwise(
        split(lower("line"), " ")
    )
    return array_remove(transform(words, hash_fn), hash_fn(lit(""))).alias("words")


def _length_biased_hash(word: Column) -> Column:
    """Return a hash that is usually smaller for long words, which tend to be rare. Collisions only add candidates.

    Spark interprets expressions inside ``transform`` for every word, so this uses as few operators as possible.
    """
    return call_function("shiftrightunsigned", xxhash64(word), octet_length(word))


def _shingle_count(width: int) -> Column:
    return greatest(F.size("words") - (width - 1), lit(1))


def _shingle_hash(start: Column, width: int) -> Column:
    return xxhash64(*(get("words", start + offset) for offset in range(width)))


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    """Return ``share * size`` rounded up to an integer."""
    return ceil(size.cast("long") * share.numerator / share.denominator)
