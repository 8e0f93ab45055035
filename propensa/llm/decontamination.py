"""Detect benchmark items in documents, even with changed numbers, names or units, using built-in expressions.

Both sides are normalised to a *template*: their lowercased words, with a typed placeholder for each
number, unit and name. Sliding windows over the templates are joined on their hash. Where windows align
a document with an item, the placeholder *slots* must be consistent: a value repeated in the item always
maps to the same value, and distinct names stay distinct. Each *alignment* must also contain a few *fixed*
(non-slot) words, at any position. If either check fails, only verbatim windows count.

A corpus has one window per word. A fixed-size Bloom filter discards nearly all of them during the scan,
so only candidate matches are shuffled. Joins are salted to handle skew from widely quoted passages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from propensa.llm.frames import (
    BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint_and_cleanup,
    document_key,
    bloom_prefilter,
    salted_join,
    unused_column_name,
)
from propensa.runtime import collect_distinct_values

# A word is a run of letters, a number with its separators, or a unit symbol.
WORD_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[%°$€£¥]"

# Any capitalised word may be a name. Sentence-initial words are harmless, as both sides treat them alike.
CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"

# Spelled-out numbers that appear in questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()

# Units of length, mass, volume, time, speed, currency and proportion: symbols and abbreviations, then full names.
UNIT_SYMBOLS = (
    "mm cm m km ft yd mg g kg oz lb lbs ml l sec min hr mph kph $ € £ ¥ % °".split()
)
UNIT_NAMES = """
    millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ounce pound ton milliliter
    liter litre gallon second minute hour day week month year cent dollar euro degree
""".split()
UNITS = [
    *UNIT_SYMBOLS,
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    "inch",
    "inches",
    "foot",
    "feet",
    "percent",
]

# Template placeholder IDs. Every other word is represented by its hash.
SLOTS = NUMBER, UNIT, NAME = 1, 2, 3


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` words must cover ``min_words`` of the item's words, or ``min_share``
    of them. A shorter item forms a single window; items below ``min_item_words`` are skipped as too generic.
    An alignment with fewer than ``min_fixed_words`` fixed words across its windows only matches verbatim.

    ``filter_cells`` sizes the Bloom filter and does not affect results. It should be at least a tenth of
    the benchmark's word count.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    min_item_words: int = 5
    min_fixed_words: int = 3
    filter_cells: int = BROADCAST_ROWS


DEFAULT_RULE = MatchRule()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    Output columns are ``doc`` (the document key, including ``doc_id``), ``item_id``, ``item_words`` (the item's
    word count), ``matched_words`` (how many matched) and ``reparameterised`` (whether a slot value changed).
    Case, punctuation and whitespace are ignored. Null and empty texts never match, and duplicate
    documents or items count once.
    """
    item_windows = checkpoint_and_cleanup(_benchmark_windows(benchmark, rule))
    templates = _explode_template_variants(
        _build_templates(docs, document_key().alias("doc"))
    )
    doc_windows = _sliding_windows(
        templates, collect_distinct_values(item_windows, "width")
    )
    candidates = bloom_prefilter(
        _hash_windows(doc_windows, rule), item_windows, "hash", rule.filter_cells
    ).select(
        "doc",
        "start",
        "hash",
        "blank",
        _window_slice("template").alias("template"),
        _window_slice("words").alias("found"),
    )
    matches = _join_windows(
        checkpoint_and_cleanup(candidates.distinct()), item_windows, rule
    )
    min_matched_words = least(lit(rule.min_words), rule.min_share * col("item_words"))
    return (
        _matched_words(matches, rule)
        .groupBy("doc", "item", "item_words")
        .agg(
            count_distinct("item_word").alias("matched_words"),
            F.max("changed").alias("reparameterised"),
        )
        .filter(col("matched_words") >= min_matched_words)
        .select("doc", "item.item_id", "item_words", "matched_words", "reparameterised")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best match from ``find_contamination`` to every row.

    The best match has the most ``matched_words``, with ties broken by lowest ``item_id``. Both columns and
    ``reparameterised`` are null for uncontaminated documents. An empty benchmark flags no documents.
    """
    key_col = unused_column_name(docs, "key")
    summary_col = unused_column_name(docs, "leaks")
    match_cols = ("item_id", "matched_words", "reparameterised")
    best_match = F.min(struct(-col("matched_words"), *match_cols)).alias("closest")
    matches_by_doc = find_contamination(docs, benchmark, rule).groupBy(
        col("doc").alias(key_col)
    )
    summary = matches_by_doc.agg(
        struct(count("*").alias("n_items"), best_match).alias(summary_col)
    )
    flags = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": coalesce(f"{summary_col}.n_items", lit(0)),
        **{name: col(f"{summary_col}.closest.{name}") for name in match_cols},
    }
    return (
        docs.withColumn(key_col, document_key())
        .join(summary, key_col, "left")
        .withColumns(flags)
        .drop(key_col, summary_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, leaving the other rows unchanged."""
    key_col = unused_column_name(docs, "key")
    contaminated_keys = (
        find_contamination(docs, benchmark, rule)
        .select(col("doc").alias(key_col))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        document_key() == col(key_col),
        "left_anti",
    )


def _build_templates(texts: DataFrame, key: Column) -> DataFrame:
    """Tokenize each text into lowercase ``words`` and build templates with and without name placeholders."""

    def slot_type(word: Column) -> Column:
        is_number = F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS)
        return when(is_number, NUMBER).when(word.isin(UNITS), UNIT)

    def encode_with_names(word: Column, raw_word: Column) -> Column:
        return (
            slot_type(word)
            .when((word != raw_word) & raw_word.rlike(CAPITALISED_PATTERN), NAME)
            .otherwise(xxhash64(word))
        )

    templates = {
        "template": zip_with("words", "written", encode_with_names),
        "caseless": transform(
            "words", lambda word: slot_type(word).otherwise(xxhash64(word))
        ),
    }
    return (
        texts.select(
            key, regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("written")
        )
        .withColumn("words", transform("written", lower))
        .withColumns(templates)
    )


def _explode_template_variants(templates: DataFrame) -> DataFrame:
    """Emit one row per distinct ``template`` of a text, treating capitalised words as names or as plain words."""
    return templates.withColumn(
        "template", explode(array_distinct(array("template", "caseless")))
    )


def _sliding_windows(templates: DataFrame, widths: Sequence[int | Column]) -> DataFrame:
    """Emit one row per window that fits in the text, with its ``width`` and 1-based ``start``."""
    last_start = size("words") - col("width") + 1
    with_width = templates.withColumn(
        "width", explode(array(*map(lit, widths)).cast("array<int>"))
    )
    return with_width.withColumn(
        "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )


def _window_slice(col_name: str) -> Column:
    return F.slice(col_name, col("start"), col("width"))


def _hash_windows(windows: DataFrame, rule: MatchRule) -> DataFrame:
    """Emit a row with each window's template ``hash``, plus one with its verbatim hash if it has few fixed words.

    ``blank`` marks the hash of a slot-only template. Template hashes are computed without copying the window.
    """
    tokens = [
        when(col("width") > i, get("template", col("start") + (i - 1)))
        for i in range(rule.window)
    ]
    n_fixed = sum(when(~token.isin(*SLOTS), 1).otherwise(0) for token in tokens)
    annotated = windows.withColumns({"shape": xxhash64(*tokens), "n_fixed": n_fixed})
    is_sparse = col("n_fixed") < rule.min_fixed_words
    sparse_hashes = when(is_sparse, array("shape", xxhash64(_window_slice("words"))))
    hashed = annotated.withColumn(
        "hash", explode(sparse_hashes.otherwise(array("shape")))
    )
    return hashed.withColumn(
        "blank", is_sparse & (col("n_fixed") == 0) & (col("hash") == col("shape"))
    )


def _benchmark_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Build the item windows with every hash needed to match copies that change names or letter case."""
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    n_words = size("words")
    width = when(n_words >= rule.min_item_words, least(n_words, lit(rule.window)))
    templates = _explode_template_variants(
        _build_templates(benchmark.select("item_id", "text").distinct(), item_key)
    )
    hashed = _hash_windows(_sliding_windows(templates, [width]), rule)
    return hashed.select(
        "item",
        n_words.alias("item_words"),
        "width",
        col("start").alias("item_start"),
        _window_slice("words").alias("wanted"),
        "hash",
        "blank",
    ).distinct()


def _join_windows(
    doc_windows: DataFrame, item_windows: DataFrame, rule: MatchRule
) -> DataFrame:
    """Join document windows to benchmark item windows on their hash.

    All runs of numbers share the same template, so slot-only (``blank``) windows are also joined on
    position, and only within alignments that have enough fixed words, as they cannot count elsewhere.
    """
    anchors = salted_join(
        doc_windows.filter("NOT blank"), item_windows.drop("blank"), "hash", ["doc"]
    )
    fixed_positions = transform(
        "template", lambda token, i: when(~token.isin(*SLOTS), col("item_start") + i)
    )
    blank_windows = item_windows.filter("blank").drop("blank")
    if blank_windows.isEmpty():
        return anchors
    alignments = (
        anchors.withColumns(
            {
                "shift": col("start") - col("item_start"),
                "fixed_word": explode(fixed_positions),
            }
        )
        .groupBy("doc", "item", "shift")
        .agg(size(collect_set("fixed_word")).alias("n_fixed"))
        .filter(col("n_fixed") >= rule.min_fixed_words)
    )
    candidates = salted_join(
        checkpoint_and_cleanup(alignments), blank_windows, "item", ["doc"]
    )
    blank_matches = candidates.withColumn(
        "start", col("item_start") + col("shift")
    ).join(doc_windows, ["doc", "start", "hash"])
    return anchors.unionByName(blank_matches.select(anchors.columns))


def _matched_words(matches: DataFrame, rule: MatchRule) -> DataFrame:
    """Check slot consistency for each document-item alignment and emit one row per word that counts as matched."""
    words = matches.select(
        "doc",
        "item",
        "item_words",
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        (col("wanted") == col("found")).alias("verbatim"),
        posexplode(arrays_zip("template", "wanted", "found")).alias("offset", "word"),
    )
    item_position = col("item_start") + col("offset")
    is_slot = col("word.template").isin(*SLOTS)
    is_name = col("word.template") == NAME

    def slot_value(side: str) -> Column:
        """Return a slot's value on one side, stripping the trailing "s" from units so plurals match singulars."""
        word = col("word")[side]
        return when(col("word.template") == UNIT, rtrim(word, lit("s"))).otherwise(word)

    def n_distinct(condition: Column, *sides: str) -> Column:
        return size(collect_set(when(condition, array(*map(slot_value, sides)))))

    slots_are_consistent = n_distinct(is_slot, "wanted", "found") == n_distinct(
        is_slot, "wanted"
    )
    names_are_distinct = n_distinct(is_name, "wanted", "found") == n_distinct(
        is_name, "found"
    )
    has_min_fixed_words = (
        size(collect_set(when(~is_slot, item_position))) >= rule.min_fixed_words
    )
    # Each group is bounded by one item's window count, regardless of document length or frequency.
    alignments = words.groupBy("doc", "item", "item_words", "shift").agg(
        (slots_are_consistent & names_are_distinct & has_min_fixed_words).alias(
            "consistent"
        ),
        (~F.min("verbatim")).alias("differs"),
        collect_set(item_position).alias("covered"),
        collect_set(when(col("verbatim"), item_position)).alias("copied"),
    )
    matched_positions = when(col("consistent"), col("covered")).otherwise(col("copied"))
    changed = (col("consistent") & col("differs")).alias("changed")
    return alignments.select(
        "doc",
        "item",
        "item_words",
        changed,
        explode(matched_positions).alias("item_word"),
    )
