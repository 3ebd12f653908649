"""Detect benchmark contamination, including copies with changed numbers, names or units, using built-in Spark operators.

Documents and benchmark items are tokenized, and numbers, names and units are replaced with typed placeholders (*slots*)
to form templates. Token windows are hash-joined on their literal tokens to find verbatim matches, and also on their
templates. Matches on the same diagonal (document position minus item offset) form an alignment. An alignment is a leak
if it contains a verbatim window or its slots are *consistent*: the document repeats a value wherever the item does, and
vice versa. For example, "Tom has 3 ... Tom" matches "Ann has 7 ... Ann", but not "Ann has 7 ... Bob". Items with the
same template and repetition pattern form a *family*, which is aligned once for all its members.

Case, punctuation and whitespace are ignored. Any capitalised word is treated as a name, so items are also indexed
without name placeholders to match lowercase or uppercase copies. A multi-word number, such as "twenty-five" or
"3 million", is a single token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.tables import (
    has_duplicates,
    scratch_tables,
    select_texts,
    sanitize_utf8,
)
from orderstrata.operators.joins import null_safe_join
from orderstrata.session import materialized

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and common units of length, mass, volume, time, money and data.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "hundred thousand million billion dozen".split()
NUMBER_WORDS = ["zero", *ONES, *TEENS, *TENS, *SCALES]
UNIT_WORDS = """
millimeter centimeter meter metre kilometer kilometre yard mile acre hectare milligram gram kilogram ton tonne ounce
pound milliliter liter litre cup pint gallon second minute hour day week month year cent dollar euro degree byte
""".split()
UNIT_FORMS = """
mm cm km ft inch inches foot feet mph mg kg oz lb lbs ml sec min hr hrs yen usd eur gbp percent kb mb gb tb
""".split()

# Matches a number with its separators, a single Chinese or Japanese character, or a run of other letters.
TOKEN_PATTERN = r"(?:[a-zA-Z]++|[\p{L}\p{M}&&[^\u3040-\u9fff]])++|\p{N}++(?:[.,]\p{N}++)*+|[\u3040-\u9fff&&\p{L}]"

# Maximum size of the benchmark Bloom filter in 64-bit words, which keeps it safe to broadcast.
BLOOM_FILTER_WORDS = 1 << 20
# Texts are searched in overlapping chunks, each covering this many window start positions.
WINDOWS_PER_CHUNK = 256
# Broadcast threshold for an index, in windows (on the order of a hundred bytes each).
BROADCAST_WINDOWS = 50_000


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for the ``(item_id, text)`` rows of ``benchmark`` using sliding windows of ``window`` tokens.

    Items shorter than a window must match in full. Items with fewer than ``min_tokens`` tokens are skipped because they
    could match by chance, and null texts never match. An alignment is consistent if at least a ``min_consistency``
    fraction of its repeated slot values agree. Any two lists of numbers are consistent, so an alignment without a
    verbatim window must also share at least ``min_tokens / 2`` words with the item over its full length.
    """

    benchmark: DataFrame
    window: int = 13
    min_tokens: int = 8
    min_consistency: float = 0.75

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per leak: ``doc_id``, ``item_id``, the token range ``start:end``, the number of ``windows``,
        how many are ``verbatim``, and ``consistency``. ``text_hash`` distinguishes rows with a null or duplicate ID.

        A rewritten passage is reported for every item it matches. A fully verbatim passage is reported only for the
        items it quotes, not as a rewrite of other items with the same template.
        """
        with scratch_tables(docs.sparkSession) as persist:
            items = persist(self._items())
            phrases, templates = persist(_build_phrase_index(items)), persist(
                _build_template_index(items)
            )
            widths = sorted(
                width for (width,) in items.select("width").distinct().collect()
            ) or [self.window]
            texts = _tokens(
                select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
            )
            windows = persist(
                _find_candidate_windows(
                    texts,
                    widths,
                    phrases.select("hash").union(templates.select("hash")),
                )
            )
            phrases, templates = _with_hash_join_hint(phrases), _with_hash_join_hint(
                templates
            )
            exact_matches = windows.filter("is_literal").join(phrases, "key")
            template_windows = windows.filter("NOT is_literal")
            reworded_docs = persist(_find_reworded_texts(template_windows, phrases))
            windows_to_align = null_safe_join(
                template_windows, reworded_docs, reworded_docs.columns, "left_semi"
            )
            alignments = _build_alignments(windows_to_align, templates, phrases).join(
                items, "family"
            )
            is_match = (F.col("consistency") >= self.min_consistency) & (
                2 * _count_shared_words() >= self._shortest
            )
            return materialized(
                _find_contamination(
                    exact_matches, alignments.withColumn("fits", is_match)
                )
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, whether it is ``contaminated``, the number of matched items and
        windows, and whether any matched window is ``reparameterised``.

        Texts are scanned a second time only when needed to distinguish rows with duplicate or null IDs.
        """
        doc_keys = select_texts(docs).select(
            "doc_id", F.xxhash64("text").alias("text_hash")
        )
        ids = doc_keys.select(F.struct("doc_id").alias("id"))
        join_keys = ["doc_id", "text_hash"] if has_duplicates(ids, "id") else ["doc_id"]
        leaks_by_doc = self.leaks(docs).groupBy(*join_keys)
        leak_stats = leaks_by_doc.agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.sum("windows").alias("n_windows"),
            F.expr("max(verbatim < windows) AS reparameterised"),
        )
        return null_safe_join(doc_keys, leak_stats, join_keys, "left").selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(n_windows, 0) AS n_windows",
            "coalesce(reparameterised, false) AS reparameterised",
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows unchanged."""
        leaks = self.leaks(docs).select("doc_id", "text_hash").alias("leaks")
        same_text = F.xxhash64(sanitize_utf8("docs.text")) == F.col("leaks.text_hash")
        return docs.alias("docs").join(
            leaks, F.expr("docs.doc_id <=> leaks.doc_id") & same_text, "left_anti"
        )

    @property
    def _shortest(self) -> int:
        return min(self.min_tokens, self.window)

    def _items(self) -> DataFrame:
        """Return tokenized items with their ``family``. ``pattern`` maps each slot to its value's first position."""
        items = _tokens(
            self.benchmark.select("item_id", sanitize_utf8().alias("text")).distinct()
        )
        slot_values = F.zip_with(
            "template",
            "tokens",
            lambda term, token: F.when(term.isin(NUMBER, NAME, UNIT), token),
        )
        return (
            items.withColumn(
                "width",
                F.least(
                    F.lit(self.window), F.coalesce(F.array_size("tokens"), F.lit(0))
                ),
            )
            .filter(F.col("width") >= self._shortest)
            .withColumn("values", slot_values)
            .withColumn(
                "pattern",
                F.transform("values", lambda value: F.array_position("values", value)),
            )
            .withColumn(
                "family",
                F.unhex(F.sha2(F.to_json(F.struct("template", "pattern")), 256)),
            )
            .drop("values")
        )


def _tokens(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with lowercase ``tokens`` and their ``template``."""
    units = [*UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS), *UNIT_FORMS]

    def to_template_term(token: Column, lower: Column) -> Column:
        # Run the cheap range and lowercase comparisons first so that most tokens skip the regexes.
        is_numeral = ~lower.between("a", "z\uffff") & token.rlike(r"^\p{N}")
        is_name = (token != lower) & token.rlike(r"^\p{Lu}.*\p{Ll}")
        return (
            F.when(is_numeral | lower.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(units), UNIT)
            .when(is_name, NAME)
            .otherwise(lower)
        )

    return _merge_number_tokens(
        texts.withColumn(
            "written", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
        )
        .withColumn("tokens", F.transform("written", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("written", "tokens", to_template_term))
        .drop("text", "written")
    )


def _merge_number_tokens(rows: DataFrame) -> DataFrame:
    """Merge each multi-word number into one token so that it fills one slot. Lists of numbers are not merged."""
    tokens = F.col("tokens")
    template = F.col("template")
    boundaries = F.col("edges")

    def is_boundary(position: Column) -> Column:
        previous, word = (F.get(tokens, index) for index in (position - 1, position))
        both_numbers = F.get(template, position).eqNullSafe(NUMBER) & F.get(
            template, position - 1
        ).eqNullSafe(NUMBER)
        is_additive = (previous.isin(TENS) & word.isin(ONES)) | (
            previous.isin(SCALES) & word.isin(*ONES, *TEENS, *TENS)
        )
        return ~(both_numbers & (is_additive | word.isin(SCALES)))

    def merge_span(end: Column, index: Column) -> Column:
        return F.array_join(
            F.slice(tokens, boundaries[index] + 1, end - boundaries[index]), " "
        )

    boundaries_expr = F.filter(F.sequence(F.lit(0), F.size(tokens)), is_boundary)
    ends = F.slice(boundaries, 2, F.size(boundaries))
    needs_merge = F.array_size(boundaries) <= F.size(tokens)
    merged = {
        "tokens": F.transform(ends, merge_span),
        "template": F.transform(ends, lambda end: template[end - 1]),
    }
    return (
        rows.withColumn(
            "edges", F.when(F.array_contains(template, NUMBER), boundaries_expr)
        )
        .withColumns(
            {
                name: F.when(needs_merge, column).otherwise(F.col(name))
                for name, column in merged.items()
            }
        )
        .drop("edges")
    )


def _explode_windows(rows: DataFrame, widths: Column) -> DataFrame:
    """Explode ``terms`` into one row per window ``width`` and ``position``, with the window's ``hash``."""
    return (
        rows.withColumn("hashes", F.transform("terms", lambda term: F.xxhash64(term)))
        .withColumn("width", F.explode(widths))
        .withColumn(
            "position",
            F.expr(
                "explode(IF(size(hashes) >= width, sequence(0, size(hashes) - width), NULL))"
            ),
        )
        .withColumn("hash", F.xxhash64(_slice_window("hashes")))
        .drop("hashes")
    )


def _slice_window(column_name: str) -> Column:
    return F.slice(column_name, F.col("position") + 1, F.col("width"))


def _key() -> Column:
    """Build a window's join key from the same terms used to compute its ``hash``."""
    return F.array_join(_slice_window("terms"), " ")


def _build_phrase_index(items: DataFrame) -> DataFrame:
    """Index each item's windows by their literal tokens, recording each window's ``offset`` in the item."""
    windows = _explode_windows(
        items.withColumn("terms", F.col("tokens")), F.array("width")
    )
    return windows.select(
        "hash", _key().alias("key"), "item_id", F.col("position").alias("offset")
    )


def _build_template_index(items: DataFrame) -> DataFrame:
    """Index each family's template windows, with and without name masking, recording ``offset`` and ``pattern``."""
    names_unmasked = F.zip_with(
        "template",
        "tokens",
        lambda term, token: F.when(term == NAME, token).otherwise(term),
    )
    windows = _explode_windows(
        items.withColumn("terms", F.explode(F.array("template", names_unmasked))),
        F.array("width"),
    )
    columns = {
        "key": _key(),
        "offset": F.col("position"),
        "pattern": _slice_window("pattern"),
    }
    return windows.withColumns(columns).select("hash", "family", *columns).distinct()


def _split_into_chunks(texts: DataFrame, max_width: int) -> DataFrame:
    """Split ``tokens`` and ``template`` into chunks that start at offset ``first`` and overlap by ``max_width - 1``.

    Spark holds all windows of a row in memory at once, each with its own copy of the source arrays. Without chunking,
    memory usage would be quadratic in the text length.
    """
    columns = ("tokens", "template")
    chunk_size = WINDOWS_PER_CHUNK + max_width - 1

    def build_chunk(start: Column) -> Column:
        return F.struct(
            start.alias("first"),
            *(F.slice(name, start + 1, chunk_size).alias(name) for name in columns),
        )

    chunk_starts = F.sequence(
        F.lit(0), F.array_size("tokens"), F.lit(WINDOWS_PER_CHUNK)
    )
    return texts.select(
        "doc_id", "text_hash", F.inline_outer(F.transform(chunk_starts, build_chunk))
    )


def _find_candidate_windows(
    texts: DataFrame, widths: list[int], index: DataFrame
) -> DataFrame:
    """Return windows whose ``key`` may be in the index, checking both their literal ``words`` and their template."""
    variants = (
        _split_into_chunks(texts, max(widths))
        .withColumn("is_literal", F.explode(F.lit([True, False])))
        .withColumn("terms", F.expr("IF(is_literal, tokens, template)"))
    )
    windows = _apply_bloom_filter(
        _explode_windows(variants, F.lit(widths)).filter(
            F.col("position") < WINDOWS_PER_CHUNK
        ),
        index,
    )
    columns = {
        "position": F.col("first") + F.col("position"),
        "key": _key(),
        "words": _slice_window("tokens"),
    }
    return windows.withColumns(columns).select(
        "doc_id", "text_hash", "width", "is_literal", *columns
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Drop nearly all windows missing from the index with a map-side Bloom filter. There are no false negatives."""
    word_index = F.expr(f"pmod(hash, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (32, 40, 48, 56)
        )
    )
    bloom_filter = index.groupBy(word_index.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        bitmask.bitwiseAND(F.col("bits")) == bitmask
    )
    return windows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _with_hash_join_hint(index: DataFrame) -> DataFrame:
    """Hint that the index should be the build side of a hash join, with the document windows streamed.

    A larger corpus has more windows for the same few keys. They compress so well that Spark assigns more and more of
    them to a single task, which a sort-merge join would have to sort.
    """
    return index.hint(
        "broadcast" if index.count() <= BROADCAST_WINDOWS else "shuffle_hash"
    )


def _find_reworded_texts(windows: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the keys of texts with at least one non-verbatim window. Other texts need no alignment."""
    literal_keys = windows.select(
        "doc_id", "text_hash", F.array_join("words", " ").alias("key")
    )
    return literal_keys.join(phrases, "key", "left_anti").drop("key").distinct()


def _build_alignments(
    windows: DataFrame, templates: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Group matches by document, family and diagonal, dropping groups in which every match is verbatim.

    A diagonal is no longer than its family's template, which bounds the collected arrays. The aggregation sorts all
    rows in a task, so matches are first reduced to their slots and repartitioned by diagonal.
    """
    distinct_phrases = phrases.selectExpr("key AS phrase").distinct()
    matches = windows.join(
        distinct_phrases, F.array_join("words", " ") == F.col("phrase"), "left"
    ).join(templates, "key")
    slots_sql = "transform(pattern, (its, place) -> struct(offset + place AS place, words[place] AS own, its AS its))"
    columns = {
        "diagonal": F.expr("position - offset"),
        "is_rewritten": F.expr("phrase IS NULL"),
        "slots": F.expr(f"filter({slots_sql}, slot -> slot.its IS NOT NULL)"),
    }
    group_keys = ["doc_id", "text_hash", "family"]
    repartitioned = (
        matches.withColumns(columns)
        .select(*group_keys, "position", "width", *columns)
        .repartition(*group_keys, "diagonal")
    )
    alignments = repartitioned.groupBy(*group_keys, "diagonal").agg(
        F.expr("collect_set(struct(position, width)) AS matched"),
        F.expr("max(is_rewritten) AS is_rewritten"),
        F.expr("array_distinct(flatten(collect_set(slots))) AS fillings"),
    )
    # In both the document (`own`) and the item (`its`), each occurrence of a value after the first is a repeat, and
    # each additional value it maps to on the other side is a conflict.
    num_distinct_sql = (
        "size(array_distinct(fillings.own)) + size(array_distinct(fillings.its))"
    )
    conflicts_sql = f"2 * size(array_distinct(arrays_zip(fillings.own, fillings.its))) - ({num_distinct_sql})"
    consistency_sql = f"1 - coalesce(try_divide({conflicts_sql}, 2 * size(fillings) - ({num_distinct_sql})), 0)"
    return alignments.filter("is_rewritten").withColumn(
        "consistency", F.expr(consistency_sql)
    )


def _count_shared_words() -> Column:
    """Count an alignment's non-slot tokens plus the distinct names and units that are unchanged from the item."""
    positions_sql = "flatten(transform(matched, one -> sequence(one.position, one.position + one.width - 1)))"
    unchanged_sql = f"filter(fillings, slot -> slot.own = tokens[slot.place] AND template[slot.place] <> '{NUMBER}').own"
    return F.expr(
        f"size(array_distinct({positions_sql})) - size(fillings) + size(array_distinct({unchanged_sql}))"
    )


def _find_contamination(exact_matches: DataFrame, alignments: DataFrame) -> DataFrame:
    """Merge exact and template matches by document, item and diagonal, keeping groups with an exact match or ``fits``.

    Windows are deduplicated by position so that duplicate rows do not inflate the counts.
    """
    group_keys = ["doc_id", "text_hash", "item_id"]
    matches = exact_matches.selectExpr(
        *group_keys, "position - offset AS diagonal", "struct(position, width) AS quote"
    ).unionByName(
        alignments.select(*group_keys, "diagonal", "matched", "consistency", "fits"),
        allowMissingColumns=True,
    )
    merged = matches.groupBy(*group_keys, "diagonal").agg(
        F.expr(
            "array_union(collect_set(quote), flatten(collect_set(matched))) AS matched"
        ),
        F.expr("bigint(size(collect_set(quote))) AS verbatim"),
        F.expr("coalesce(max(consistency), 1) AS consistency"),
        F.expr("max(fits) AS fits"),
    )
    return merged.filter("verbatim > 0 OR fits").selectExpr(
        *group_keys,
        "array_min(matched.position) AS start",
        "array_max(transform(matched, one -> one.position + one.width)) AS end",
        "bigint(size(matched)) AS windows",
        "verbatim",
        "consistency",
    )
