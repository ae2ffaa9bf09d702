"""Remove repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in functions.

1. Each line starts a window: the shortest run from that line that meets the removal threshold. The minimum line hash
   in a window is its fingerprint, so any two occurrences of a qualifying run are guaranteed to share a fingerprint.
2. Positions are joined on their fingerprint, and unmatched positions are dropped.
3. Each match is extended in both directions to every qualifying run around it. Matching runs are compared with the
   earliest occurrence rather than pairwise, so a line shared by a third of the corpus causes no join explosion.
4. The later occurrences are removed. Runs overlap along a longer match, so together they cover all of it.

A long passage may start and end mid-line, so the same process is also applied to sentences. Long runs of sentences
repeated within a single document are detected within its row, and no windows are generated for them.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import bind, evaluate_once
from storefolio.llm.corpus import WHITE_SPACE, WORD_PATTERN, split_by_ids, words
from storefolio.operators.joins import skew_safe_lookup
from storefolio.session import checkpoint
from storefolio.sources.tables import materialize

DOCUMENT_KEYS = ["doc_id", "text_hash"]
SENTENCE_TERMINATORS = ".!?"
SENTENCE_END = rf"([{SENTENCE_TERMINATORS}][\x20\x09-\x0D]++)(?!\z)"
# A line containing none of these has exactly one space between words.
IRREGULAR_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")
# Number of sentences checked on each side to prune fingerprint candidates. Affects performance only, not results.
NEIGHBOURS = 5
# Number of sentences per anchor when detecting repeats within a document. Also affects performance only.
ANCHOR_SPACING = 32


@dataclass(frozen=True)
class DedupThresholds:
    """A repeated run of lines is removed if it has at least ``lines`` lines or at least ``words`` words.

    A shorter line may repeat by chance, so it is removed only if it appears at least ``occurrences`` times in the
    corpus. A repeated run of sentences is removed if it has at least ``passage_words`` words, regardless of line breaks.
    """

    lines: int = 3
    words: int = 4
    occurrences: int | None = None
    passage_words: int = 50

    def __post_init__(self):
        if min(self.lines, self.words, self.passage_words) < 1:
            raise ValueError("A run must have at least one line and one word")

    def reached_by(self, run: Column) -> Column:
        """Return whether an array of lines meets the line or word threshold."""
        n_words = F.aggregate(run["n_words"], F.lit(0), lambda acc, count: acc + count)
        return (F.size(run) >= self.lines) | (n_words >= self.words)


BOILERPLATE_THRESHOLDS = DedupThresholds(occurrences=5)


def find_repeated_lines(
    docs: DataFrame, thresholds: DedupThresholds = DedupThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, sorted ``removed_lines`` and ``removed_sentences`` for each affected document.

    Sentences are identified by their ``_pack_key`` key, and are listed only for lines that passages partially cover.
    """
    hashed_docs = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        evaluate_once(_hash_lines(F.col("text"))).alias("lines"),
    )
    segments = _split_into_segments(
        F.flatten("lines.hashes"), F.flatten("lines.counts"), thresholds.passage_words
    ).alias("stretches")
    sentences_per_line = F.array_remove(
        F.transform("lines.counts", lambda counts: F.size(counts)), 0
    ).alias("per_line")
    parsed_docs = hashed_docs.select(
        *DOCUMENT_KEYS,
        segments,
        sentences_per_line,
        _non_blank_lines(F.col("lines"), thresholds.words).alias("lines"),
    )
    winnowed = materialize(
        parsed_docs.withColumn("chosen", _window_minima(F.col("lines"), thresholds))
    )

    positions = winnowed.withColumn("place", F.explode("chosen")).select(
        *DOCUMENT_KEYS, *_fingerprint_context(F.col("place"), thresholds)
    )
    duplicate_fingerprints = positions.groupBy("fingerprint").count().where("count > 1")
    matches = _hash_join(
        positions, duplicate_fingerprints.select("fingerprint"), "fingerprint"
    )

    runs = checkpoint(
        matches.select(*DOCUMENT_KEYS, F.inline(_extend_fingerprint(thresholds)))
    )
    passages = materialize(_find_repeated_sentences(winnowed, thresholds.passage_words))
    span_columns = [*DOCUMENT_KEYS, "first", "last"]
    duplicate_spans = (
        _find_duplicate_runs(runs)
        .select(span_columns)
        .union(passages.select(*DOCUMENT_KEYS, F.inline("whole")))
    )
    if thresholds.occurrences:
        short_lines = winnowed.select(*DOCUMENT_KEYS, F.inline("lines")).where(
            F.col("n_words") < thresholds.words
        )
        single_line_runs = short_lines.withColumnsRenamed(
            {"hash": "run_hash", "number": "first"}
        )
        duplicate_spans = duplicate_spans.union(
            _find_duplicate_runs(single_line_runs, thresholds.occurrences).select(
                span_columns
            )
        )
    line_numbers = duplicate_spans.select(
        *DOCUMENT_KEYS, F.explode(F.sequence("first", "last")).alias("number")
    )
    sentence_keys = passages.where("size(keys) > 0").select(*DOCUMENT_KEYS, "keys")
    removal_aggs = F.sort_array(F.collect_set("number")), F.flatten(
        F.collect_list("keys")
    )
    per_document = (
        line_numbers.unionByName(sentence_keys, allowMissingColumns=True)
        .groupBy(DOCUMENT_KEYS)
        .agg(*removal_aggs)
    )
    return per_document.toDF(*DOCUMENT_KEYS, "removed_lines", "removed_sentences")


def remove_repeated_lines(
    docs: DataFrame, thresholds: DedupThresholds = DedupThresholds()
) -> DataFrame:
    """Remove from ``text`` every qualifying run of lines seen earlier, and add the line numbers as ``removed_lines``.

    "Earlier" means in a smaller ``doc_id`` or earlier in the same text, so the first occurrence of a sentence is always
    kept. Lines are split on LF, numbered from 0, trimmed, and compared by a 64-bit hash. Blank lines neither count
    towards a run nor break it; they are removed with the preceding line.

    A sentence ends at the end of its line, or with whitespace after ``.``, ``!`` or ``?``. A line with only some of its
    sentences in a repeated passage is shortened, and is not listed in ``removed_lines``.

    Rows with a null ``text`` or ``doc_id`` pass through unchanged and never match. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered by their hash. An
    existing ``removed_lines`` column is overwritten, and all other columns are preserved.
    """
    keyed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    removals = checkpoint(find_repeated_lines(docs, thresholds))
    candidates, unaffected = split_by_ids(keyed, removals)
    matched = candidates.join(removals.hint("shuffle_hash"), DOCUMENT_KEYS, "left")
    joined = matched.unionByName(unaffected, allowMissingColumns=True)
    text = F.col("row.text")
    removed_lines = F.col("removed_lines")

    def apply_removals(lines: Column) -> Column:
        remaining_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        remaining_text = F.array_join(
            F.transform(remaining_line_numbers, lambda line_number: lines[line_number]),
            "\n",
        )
        removed_keys = F.col("removed_sentences")
        return F.when(F.size(removed_keys) == 0, remaining_text).otherwise(
            _remove_sentences(lines, remaining_line_numbers, removed_keys)
        )

    deduplicated_text = F.when(removed_lines.isNull(), text).otherwise(
        bind(F.split(text, "\n"), apply_removals)
    )
    row = (
        F.col("row")
        .withField("text", deduplicated_text)
        .withField("removed_lines", F.coalesce(removed_lines, F.array()))
    )
    return joined.select(evaluate_once(row).alias("row")).select("row.*")


def deduplicate_lines(
    docs: DataFrame,
    thresholds: DedupThresholds = DedupThresholds(),
    length_column: str | None = None,
) -> DataFrame:
    """Apply ``remove_repeated_lines``, keeping the input columns and dropping documents that lost all their words.

    For shortened documents, ``length_column`` is updated to the new character count.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("others")
    )
    packed = packed.withColumn("n_bytes", F.octet_length("text"))
    is_shortened = ~F.octet_length("text").eqNullSafe(F.col("n_bytes"))
    row = F.col("others").withField("text", F.col("text"))
    if length_column:
        row = row.withField(
            length_column,
            F.when(is_shortened, F.length("text")).otherwise(row[length_column]),
        )
    deduplicated = remove_repeated_lines(packed, thresholds).where(
        ~is_shortened | F.col("text").rlike(WORD_PATTERN)
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _hash_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Run an inner ``skew_safe_lookup`` without sorting. Only ``lookup_df``, one small row per key, is held in memory."""
    return skew_safe_lookup(df, lookup_df.hint("shuffle_hash"), join_key, "inner")


def _find_duplicate_runs(runs: DataFrame, min_occurrences: int = 2) -> DataFrame:
    """Return all but the earliest run for each ``run_hash`` that occurs at least ``min_occurrences`` times."""
    position = F.struct(*DOCUMENT_KEYS, "first")
    earliest = runs.groupBy("run_hash").agg(
        F.min(position).alias("earliest"), F.count("*").alias("n")
    )
    repeated = _hash_join(
        runs, earliest.where(F.col("n") >= min_occurrences), "run_hash"
    )
    return repeated.where(position > F.col("earliest"))


def _find_repeated_sentences(docs: DataFrame, min_words: int) -> DataFrame:
    """Find the ``whole`` lines and the ``keys`` of other sentences to remove from each document with a repeated passage.

    ``docs`` must have ``lines``, ``per_line`` (sentence counts) and ``stretches`` (the segments to compare).
    """
    segments = docs.select(*DOCUMENT_KEYS, F.inline("stretches")).drop("echo")
    intra_doc_repeats = docs.select(*DOCUMENT_KEYS, F.inline("stretches.echo")).where(
        "first IS NOT NULL"
    )
    start, first, last, pos = map(F.col, ("start", "first", "last", "place"))

    sentences = segments.select("*", F.posexplode("counts").alias("place", "count"))
    fingerprint_candidates = sentences.where(
        _may_be_fingerprint(pos, F.col("count"), min_words)
    )
    positions = fingerprint_candidates.select(
        *DOCUMENT_KEYS, F.col("hashes")[pos].alias("hash"), (start + pos).alias("place")
    )
    duplicate_hashes = (
        positions.groupBy("hash").count().where("count > 1").select("hash")
    )
    match_bitmaps = materialize(
        _build_coverage_bitmaps(
            _hash_join(positions, duplicate_hashes, "hash"), pos, pos
        )
    )

    candidate_segments = split_by_ids(segments, match_bitmaps)[0].join(
        match_bitmaps.hint("shuffle_hash"), DOCUMENT_KEYS
    )
    windows = _passage_windows(candidate_segments, min_words).where(
        _may_overlap_bitmap(start + first, start + last)
    )
    run_hash = F.xxhash64(F.slice("hashes", first + 1, last - first + 1)).alias(
        "run_hash"
    )
    span_columns = (start + first).alias("first"), (start + last).alias("last")
    runs = materialize(windows.select(*DOCUMENT_KEYS, *span_columns, run_hash))
    removal_bitmaps = materialize(
        _build_coverage_bitmaps(
            _find_duplicate_runs(runs)
            .select(intra_doc_repeats.columns)
            .union(intra_doc_repeats),
            first,
            last,
        )
    )
    candidate_docs = split_by_ids(
        docs.select(*DOCUMENT_KEYS, "lines", "per_line"), removal_bitmaps
    )[0]
    return _group_removals_by_line(
        candidate_docs.join(removal_bitmaps.hint("shuffle_hash"), DOCUMENT_KEYS)
    )


def _split_into_segments(hashes: Column, counts: Column, min_words: int) -> Column:
    """Split a document's sentences into segments with ``start``, ``hashes``, ``counts`` and an optional ``echo``.

    An anchor's context contains every window that starts between it and the next anchor. If the context occurs earlier
    in the document, so do all those windows. Consecutive repeated contexts form the ``echo``: the duplicate span after
    a segment, whose sentences from ``first`` to ``last`` are removed.
    """
    context_size = 2 * ANCHOR_SPACING + min_words

    def make_segment(
        start: Column,
        segment_hashes: Column,
        segment_counts: Column,
        duplicate_span: Column,
    ) -> Column:
        return _named_struct(
            start=start,
            hashes=segment_hashes,
            counts=segment_counts,
            echo=duplicate_span,
        )

    def segment_document(doc: Column) -> Column:
        def split_at_repeats(anchors: Column) -> Column:
            def run_to_segment(run: Column, next_run: Column) -> Column:
                start = anchors[run["first"]]
                repeat_start = F.get(anchors, run["last"] + 1)
                length = (
                    F.coalesce(repeat_start + min_words, F.size(doc["hashes"])) - start
                )
                slices = (
                    F.slice(doc[name], start + 1, length)
                    for name in ("hashes", "counts")
                )
                duplicate_span = _named_struct(
                    first=repeat_start,
                    last=anchors[next_run["first"] - 1] + (context_size - 1),
                )
                return make_segment(
                    start, *slices, F.when(repeat_start.isNotNull(), duplicate_span)
                )

            context_hashes = F.transform(
                anchors,
                lambda anchor: F.xxhash64(
                    F.slice(doc["hashes"], anchor + 1, context_size)
                ),
            )
            return bind(
                _first_occurrence_ranges(context_hashes),
                lambda runs: F.zip_with(
                    runs, F.slice(runs, 2, F.size(runs)), run_to_segment
                ),
            )

        single_segment = F.array(
            make_segment(F.lit(0), doc["hashes"], doc["counts"], F.lit(None))
        )
        return F.when(
            F.size(doc["hashes"]) > context_size,
            bind(_anchor_positions(doc["hashes"]), split_at_repeats),
        ).otherwise(single_segment)

    return bind(_named_struct(hashes=hashes, counts=counts), segment_document)


def _anchor_positions(hashes: Column) -> Column:
    """Return 0 and the position of the minimum hash in each later block; repeated runs tend to share these anchors."""

    def select_anchor(start: Column) -> Column:
        block = F.slice(hashes, start + 1, ANCHOR_SPACING)
        return F.when(start > 0, start + _argmin(block)).otherwise(0)

    return F.transform(
        F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(ANCHOR_SPACING)), select_anchor
    )


def _argmin(values: Column) -> Column:
    """Return the zero-based index of the minimum value, taking the leftmost on ties."""
    return bind(
        values, lambda arr: F.array_position(arr, F.array_min(arr)).cast("int") - 1
    )


def _first_occurrence_ranges(values: Column) -> Column:
    """Return the ``first`` and ``last`` position of each run of consecutive first occurrences in the array."""

    def find_first_positions(sorted_entries: Column) -> Column:
        first_occurrences = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["value"].eqNullSafe(
                F.get(sorted_entries, i - 1)["value"]
            ),
        )
        return F.sort_array(first_occurrences["place"])

    def collapse_to_ranges(positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions,
                lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step),
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: _named_struct(first=first, last=last),
        )

    entries = F.transform(
        values, lambda value, pos: _named_struct(value=value, place=pos)
    )
    return bind(bind(F.sort_array(entries), find_first_positions), collapse_to_ranges)


def _named_struct(**fields: Column) -> Column:
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def _may_be_fingerprint(pos: Column, word_count: Column, min_words: int) -> Column:
    """Return false only if nearby longer sentences prevent this one from being the fingerprint of any window.

    A window's fingerprint is its longest sentence (leftmost on ties), as that is the least likely to repeat by chance.
    """

    def count_neighbour_words(
        direction: int, is_lower_priority: Callable[[Column], Column]
    ) -> Column:
        total = F.lit(min_words)
        for distance in range(NEIGHBOURS, 0, -1):
            neighbour_words = F.get("counts", pos + direction * distance)
            total = F.when(
                is_lower_priority(neighbour_words),
                neighbour_words.cast("bigint") + total,
            ).otherwise(0)
        return total

    words_before = count_neighbour_words(-1, lambda n: n < word_count)
    words_after = count_neighbour_words(1, lambda n: n <= word_count)
    return words_before + word_count + words_after >= min_words


def _passage_windows(segments: DataFrame, min_words: int) -> DataFrame:
    """Emit ``first`` and ``last`` for the shortest windows of ``min_words`` words that start or end at each sentence.

    These cover everything that longer windows do. Rows are exploded and filtered in generated code, which is many
    times faster than a higher-order function over the words and avoids copying the arrays.
    """

    def get_sentence_index(offset: Column | int) -> Column:
        return F.get("owners", F.col("word") + offset)

    word_to_sentence = F.flatten(
        F.transform("counts", lambda count, pos: F.array_repeat(pos, count))
    )
    word_rows = segments.withColumn("owners", evaluate_once(word_to_sentence)).select(
        "*", F.posexplode_outer("owners").alias("word", "first")
    )
    end = get_sentence_index(min_words - 1)
    next_end = F.coalesce(
        get_sentence_index(F.get("counts", "first") + (min_words - 1)), F.size("counts")
    )
    window_starts = word_rows.where(
        ~F.col("first").eqNullSafe(get_sentence_index(-1)) & end.isNotNull()
    )
    return window_starts.withColumn(
        "last", F.explode(F.sequence(end, F.greatest(end, next_end - 1)))
    )


def _running_totals(counts: Column) -> Column:
    """Compute inclusive prefix sums. Each pass doubles the span summed; appending would copy the array per element."""

    def add_shifted(sums: Column, power: Column) -> Column:
        span = F.call_function("shiftleft", F.lit(1), power)
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), span), sums), 1, F.size(sums)
        )
        return F.zip_with(sums, shifted, lambda x, y: x + y)

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.greatest(F.size(counts), F.lit(1))).cast("int")),
        counts,
        add_shifted,
    )


def _build_coverage_bitmaps(spans: DataFrame, first: Column, last: Column) -> DataFrame:
    """Build a ``bitmap`` per document, in 64-bit blocks, of the sentences in any span from ``first`` to ``last``."""
    block = F.col("block")
    blocks = spans.withColumn(
        "block", F.explode(F.sequence(_block_index(first), _block_index(last)))
    )
    merged = blocks.groupBy(*DOCUMENT_KEYS, "block").agg(
        F.bit_or(_range_bitmask(first, last, block)).alias("value")
    )
    bitmap = _scatter_to_array(F.collect_list(F.struct(block.alias("place"), "value")))
    return merged.groupBy(DOCUMENT_KEYS).agg(bitmap.alias("bitmap"))


def _scatter_to_array(entries: Column) -> Column:
    """Build a dense array with each entry's ``value`` at index ``place``, filling gaps with nulls."""

    def fill_gaps(sorted_entries: Column) -> Column:
        def pad_entry(entry: Column, i: Column) -> Column:
            gap = (
                entry["place"]
                - F.coalesce(F.get(sorted_entries, i - 1)["place"], F.lit(-1))
                - 1
            )
            return F.concat(F.array_repeat(F.lit(None), gap), F.array(entry["value"]))

        return F.flatten(F.transform(sorted_entries, pad_entry))

    return bind(F.sort_array(entries), fill_gaps)


def _block_index(pos: Column) -> Column:
    return F.shiftright(pos, 6)


def _range_bitmask(first: Column, last: Column, block: Column) -> Column:
    """Return the bitmask for sentences ``first`` to ``last`` within one of the blocks they overlap."""
    low = F.greatest(first - block * 64, F.lit(0))
    high = F.least(last - block * 64, F.lit(63))
    ones = F.lit(-1).cast("bigint")
    return F.call_function("shiftleft", ones, low).bitwiseAND(
        F.call_function("shiftrightunsigned", ones, 63 - high)
    )


def _count_covered(first: Column, last: Column, block: Column) -> Column:
    """Count the bits set in ``bitmap`` for sentences ``first`` to ``last`` within one of the blocks they overlap."""
    return F.coalesce(
        F.bit_count(
            F.get("bitmap", block).bitwiseAND(_range_bitmask(first, last, block))
        ),
        F.lit(0),
    )


def _may_overlap_bitmap(first: Column, last: Column) -> Column:
    """Return false only if no sentence from ``first`` to ``last`` is set in ``bitmap``."""
    first_block = _block_index(first)
    last_block = _block_index(last)
    return (
        (_count_covered(first, last, first_block) > 0)
        | (_count_covered(first, last, last_block) > 0)
        | (last_block - first_block > 1)
    )


def _group_removals_by_line(docs: DataFrame) -> DataFrame:
    """Convert each document's ``bitmap`` to ``whole`` lines to remove and sentence ``keys`` for partial removals."""

    def classify_line(stop: Column, i: Column) -> Column:
        line = F.col("lines")[i]
        n_sentences = F.col("per_line")[i]
        first, last = stop - n_sentences, stop - 1
        span = F.struct(line["number"].alias("first"), line["last"].alias("last"))
        removed_positions = F.filter(
            F.sequence(first, last),
            lambda pos: _count_covered(pos, pos, _block_index(pos)) > 0,
        )
        keys = F.transform(
            removed_positions, lambda pos: _pack_key(line["number"], pos - first)
        )

        def build_removal(n_removed: Column) -> Column:
            partial_keys = F.when(
                n_removed.between(1, n_sentences - 1), keys
            ).otherwise(F.array())
            return F.struct(
                F.when(n_removed == n_sentences, span).alias("whole"),
                partial_keys.alias("keys"),
            )

        blocks = F.sequence(_block_index(first), _block_index(last))
        return F.aggregate(
            blocks,
            F.lit(0),
            lambda acc, block: acc + _count_covered(first, last, block),
            build_removal,
        )

    classified = docs.withColumn(
        "judged",
        evaluate_once(F.transform(_running_totals(F.col("per_line")), classify_line)),
    )
    whole_lines = F.array_compact("judged.whole").alias("whole")
    return classified.select(
        *DOCUMENT_KEYS, whole_lines, F.flatten("judged.keys").alias("keys")
    )


def _pack_key(high: Column, low: Column) -> Column:
    """Pack two 32-bit integers, such as a line number and a sentence index within that line, into one bigint."""
    return F.shiftleft(high.cast("bigint"), 32) + low


def _unpack_key(key: Column) -> tuple[Column, Column]:
    return F.shiftright(key, 32).cast("int"), key.bitwiseAND((1 << 32) - 1).cast("int")


def _split_sentences(line: Column) -> Column:
    """Split a line into sentences, preserving whitespace so that concatenating them restores the line."""
    return F.split(F.regexp_replace(line, SENTENCE_END, "$1\n"), "\n")


def _remove_sentences(
    lines: Column, line_numbers: Column, removed_keys: Column
) -> Column:
    """Rebuild the text from the lines in ``line_numbers``, omitting the sentences in ``removed_keys``."""

    def rebuild_text(sentences_by_line: Column) -> Column:
        def get_sentence_keys(line_number: Column) -> Column:
            return F.transform(
                sentences_by_line[line_number],
                lambda sentence, pos: _pack_key(line_number, pos),
            )

        def concat_sentences(remaining_keys: Column) -> Column:
            def render_sentence(key: Column, i: Column) -> Column:
                line_number, pos = _unpack_key(key)
                line_break = F.when(
                    _unpack_key(F.get(remaining_keys, i - 1))[0] != line_number, "\n"
                ).otherwise("")
                return F.concat(line_break, sentences_by_line[line_number][pos])

            return F.array_join(F.transform(remaining_keys, render_sentence), "")

        return bind(
            F.array_except(
                F.flatten(F.transform(line_numbers, get_sentence_keys)), removed_keys
            ),
            concat_sentences,
        )

    def split_flagged_lines(split_mask: Column) -> Column:
        return F.zip_with(
            lines,
            split_mask,
            lambda line, should_split: F.when(
                should_split, _split_sentences(line)
            ).otherwise(F.array(line)),
        )

    affected_line_numbers = F.array_intersect(
        line_numbers, F.transform(removed_keys, lambda key: _unpack_key(key)[0])
    )
    split_flags = F.transform(
        affected_line_numbers,
        lambda line_number: F.struct(
            line_number.alias("place"), F.lit(True).alias("value")
        ),
    )
    return bind(split_flagged_lines(_scatter_to_array(split_flags)), rebuild_text)


def _hash_lines(text: Column) -> Column:
    """Return each line's ``hash`` with the ``hashes`` and word ``counts`` of its sentences (empty for blank lines).

    Single-spaced lines take a fast path that gives the same result without regular expressions, which would dominate
    the runtime. It checks for the rarer sentence terminators first, as searching is cheaper than replacing.
    """

    def summarize_line(
        line: Column, sentences: Column, count_words: Callable[[Column], Column]
    ) -> Column:
        def build_struct(line_sentences: Column) -> Column:
            hashes = F.transform(line_sentences, lambda sentence: F.xxhash64(sentence))
            return _named_struct(
                hash=F.xxhash64(line),
                hashes=hashes,
                counts=F.transform(line_sentences, count_words),
            )

        return bind(F.when(line != "", sentences).otherwise(F.array()), build_struct)

    def trim_whitespace(value: Column) -> Column:
        return F.btrim(value, F.lit(WHITE_SPACE))

    def count_words_by_spaces(sentence: Column) -> Column:
        return (
            F.octet_length(sentence)
            - F.octet_length(F.replace(sentence, F.lit(" ")))
            + 1
        )

    def insert_breaks(line: Column, terminators: str) -> Column:
        return reduce(
            lambda acc, terminator: F.replace(
                acc, F.lit(f"{terminator} "), F.lit(f"{terminator}\n")
            ),
            terminators,
            line,
        )

    def hash_line(line: Column) -> Column:
        def contains_any(substrings: Iterable[str]) -> Column:
            return reduce(or_, (line.contains(substring) for substring in substrings))

        trimmed = F.trim(line)
        delimited = F.when(
            contains_any(SENTENCE_TERMINATORS[1:]),
            insert_breaks(trimmed, SENTENCE_TERMINATORS),
        ).otherwise(insert_breaks(trimmed, SENTENCE_TERMINATORS[0]))
        fast_path = summarize_line(
            trimmed, F.split(delimited, "\n"), count_words_by_spaces
        )
        regex_path = summarize_line(
            trim_whitespace(line),
            F.transform(_split_sentences(line), trim_whitespace),
            lambda sentence: F.size(words(sentence)),
        )
        return F.when(contains_any(IRREGULAR_WHITESPACE), regex_path).otherwise(
            fast_path
        )

    return F.transform(F.split(text, "\n"), hash_line)


def _non_blank_lines(hashed_lines: Column, word_cap: int) -> Column:
    """Return each non-blank line's ``hash``, ``n_words`` (capped at ``word_cap``), ``number`` and ``last``.

    ``last`` is the number of the final blank line directly after it, or its own number if there is none.
    """

    def annotate_line(line: Column, line_number: Column) -> Column:
        capped_total = F.least(
            F.aggregate(line["counts"], F.lit(0), lambda acc, count: acc + count),
            F.lit(word_cap),
        )
        n_words = F.when(F.array_max(line["counts"]) >= word_cap, word_cap).otherwise(
            capped_total
        )
        return F.named_struct(
            F.lit("hash"),
            line["hash"],
            F.lit("n_words"),
            n_words,
            F.lit("number"),
            line_number,
        )

    def attach_trailing_blanks(lines: Column) -> Column:
        def add_span_end(line: Column, pos: Column) -> Column:
            return line.withField(
                "last",
                F.coalesce(F.get(lines, pos + 1)["number"], F.size(hashed_lines)) - 1,
            )

        return F.transform(lines, add_span_end)

    return bind(
        F.filter(
            F.transform(hashed_lines, annotate_line), lambda line: line["n_words"] > 0
        ),
        attach_trailing_blanks,
    )


def _window_minima(lines: Column, thresholds: DedupThresholds) -> Column:
    """Return the distinct positions in ``lines`` of each window's minimum hash, taking the leftmost on ties."""

    def find_window_argmin(start: Column) -> Column:
        runs = (
            F.slice(lines, start + 1, length)
            for length in range(1, thresholds.lines + 1)
        )
        window = F.coalesce(
            *(F.when(thresholds.reached_by(run), run["hash"]) for run in runs)
        )
        return start + _argmin(window)

    def select_fingerprint(line: Column, start: Column) -> Column:
        return F.when(line["n_words"] >= thresholds.words, start).otherwise(
            find_window_argmin(start)
        )

    return F.array_distinct(F.array_compact(F.transform(lines, select_fingerprint)))


def _fingerprint_context(pos: Column, thresholds: DedupThresholds) -> list[Column]:
    """Return the ``fingerprint``, the lines a window can span (``around``), and how many precede it (``n_before``).

    No window needs to span two adjacent lines that each meet the word threshold, since the runs on either side already
    cover the same lines.
    """
    lines = F.col("lines")

    def get_context_size(direction: int) -> Column:
        line_words = lines[pos]["n_words"]
        neighbour_words = F.get(lines, pos + direction)["n_words"]
        return F.when(
            (line_words >= thresholds.words) & (neighbour_words >= thresholds.words), 0
        ).otherwise(thresholds.lines - 1)

    n_before = F.least(pos, get_context_size(-1))
    context_lines = F.slice(
        lines, pos - n_before + 1, n_before + 1 + get_context_size(1)
    )
    return [
        lines[pos]["hash"].alias("fingerprint"),
        n_before.alias("n_before"),
        context_lines.alias("around"),
    ]


def _extend_fingerprint(thresholds: DedupThresholds) -> Column:
    """Extend a fingerprint left and right into every qualifying run of at most ``thresholds.lines`` lines."""
    n_before = F.col("n_before")
    n_after = F.size("around") - n_before - 1
    runs = F.array(
        *(
            F.when(
                (n_before >= left) & (n_after >= right),
                F.slice("around", n_before - left + 1, left + 1 + right),
            )
            for left in range(thresholds.lines)
            for right in range(thresholds.lines - left)
        )
    )

    def summarize_run(run: Column) -> Column:
        first = F.array_min(run["number"])
        last = F.array_max(run["last"])
        return F.struct(
            F.xxhash64(run["hash"]).alias("run_hash"),
            first.alias("first"),
            last.alias("last"),
        )

    return F.transform(F.filter(runs, thresholds.reached_by), summarize_run)
