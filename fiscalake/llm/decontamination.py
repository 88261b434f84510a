"""Detect benchmark contamination with built-in Spark functions, even when numbers, names and units differ.

"Ana walks 3 km" and "Mary Ann walks twenty five miles" share the template "<name> walks <number> <unit>".
Sliding windows over the templates are hashed and joined. The words that fill the placeholders (slots) then
show whether a text restates the item or only has the same structure by coincidence.

Capitalisation stops identifying names once the casing changes, and arithmetic has no useful template. So items
and texts are matched in three modes: literally, with numbers and units as slots, and with names as slots too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.llm.corpus import lookup, prepare_texts
from fiscalake.llm.rolling import collect_widths, with_column_evaluated_once

# Scripts that are written without spaces: Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿"

# A word is a run of letters, a single letter of an unspaced script, a number with its separators, a fraction,
# or a currency or percent sign.
_WORD = (
    rf"(?:[a-zA-Z]++|(?=\P{{ASCII}})[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]])++"
    r"|(?! )(?:[0-9]++(?:(?:[.,]| ?/ ?)[0-9]++)*+|[\p{L}\p{Sc}%])"
)
_CAPITALISED = r"^\p{Lu}\p{Ll}"

# Numbers that are commonly spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros
    % percent degree degrees
""".split()

# Common sentence-initial words that are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    after an and as at but each find for he her his how if in it of on she so that the their then there
    these they this to we what when where which who why with you
""".split()

# The template of a window with fewer fixed words than this would match any table of numbers or list of names.
_MIN_FIXED_WORDS = 3

# Each match mode maps a word to a key: the hash of the lowercased word, or one of these placeholders.
_MATCH_MODES = ["literal", "typed", "named"]
_SLOTS = _NUMBER, _UNIT, _NAME = 1, 2, 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (`item_id`, `text`) that leaked into it.

    Matching windows at the same offset form an alignment. Its consistency is 1 if the item's slot values map
    one-to-one to the document's, and drops for one-to-many or many-to-one mappings. Numbers can match
    by chance but names do not, so names are also scored separately. Alignments below
    `min_consistency` are discarded. An item has leaked if the remaining alignments cover at least `min_words`
    of its words, or at least a `min_coverage` fraction of them.

    Consecutive names form one slot, as does a number continued in words. A window that is nearly all slots
    matches when quoted verbatim. With different values, it matches only when aligned with a window that has enough
    fixed words to distinguish the item from a table. An item shorter than `window` is a single window.

    The output columns are `doc_id`, `item_id`, `matched_words`, `coverage`, `first_word` (where the match starts
    in the document) and `reparameterised` (whether any slot value differs from the item's).

    Punctuation, whitespace and case are ignored. One or two words can occur in any text, so an item that short
    matches only a document that contains nothing else. Items with no words, including null text, never match.
    Duplicate items count once, and a null `item_id` is reported as null.
    Null texts, null or duplicate ids and extra columns in `documents` are handled as in `prepare_texts`.
    """
    texts = prepare_texts(documents)
    distinct_items = benchmark.select("item_id", "text").distinct()
    units_by_mode = F.posexplode(F.array(*map(_build_match_units, _MATCH_MODES))).alias(
        "reading", "wanted"
    )
    items = (
        _with_word_keys(
            distinct_items.withColumn("item", F.xxhash64("item_id", "text"))
        )
        .select("item_id", "item", F.size("words").alias("n_words"), units_by_mode)
        .withColumn("width", F.least(F.size("wanted"), F.lit(window)))
        .where("width > 0")
    )
    items = lookup(
        items,
        "items",
        64 * F.col("n_words")
        + F.octet_length(F.array_join(F.flatten("wanted.value"), "")),
    )

    alignments = _with_document_units(texts, _find_alignments(texts, items)).join(
        items, ["item", "reading"]
    )
    matched_pairs = F.expr(
        "transform(covered, place -> struct(wanted[place] AS was, found[place] AS now))"
    )
    return (
        _with_slot_consistency(
            with_column_evaluated_once(
                _extend_alignments(alignments), "matched", matched_pairs
            )
        )
        .where(F.col("consistency") >= min_consistency)
        .select(
            "doc_id",
            "item_id",
            "item",
            "n_words",
            "reparameterised",
            F.inline("matched"),
        )
        .withColumn(
            "word",
            F.expr("explode(sequence(was.start, was.start + size(was.value) - 1))"),
        )
        .groupBy("doc_id", "item_id", "item", "n_words")
        .agg(
            F.size(F.collect_set("word")).alias("matched_words"),
            F.min("now.start").alias("first_word"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("n_words"))
        .where(
            (F.col("matched_words") >= min_words) | (F.col("coverage") >= min_coverage)
        )
        .select(
            "doc_id",
            "item_id",
            "matched_words",
            "coverage",
            "first_word",
            "reparameterised",
        )
    )


def _with_word_keys(texts: DataFrame) -> DataFrame:
    """Replace `text` with its tokenized `words` and one array of word keys for each of the `_MATCH_MODES`."""

    def is_in_word_list(key: Column, words: list[str]) -> Column:
        return key.isin([F.xxhash64(F.lit(word)) for word in words])

    def mask_number_or_unit(key: Column, idx: Column) -> Column:
        is_number = _is_numeral(idx) | is_in_word_list(key, NUMBER_WORDS)
        return (
            F.when(is_number, _NUMBER)
            .when(is_in_word_list(key, UNITS), _UNIT)
            .otherwise(key)
        )

    def mask_name(key: Column, idx: Column) -> Column:
        may_be_name = (
            ~F.get("initials", idx).between(ord("a"), ord("z"))
            & ~key.isin(*_SLOTS)
            & ~is_in_word_list(key, SENTENCE_STARTERS)
        )
        return F.when(
            may_be_name & F.get("words", idx).rlike(_CAPITALISED), _NAME
        ).otherwise(key)

    df = with_column_evaluated_once(
        texts, "words", F.regexp_extract_all("text", F.lit(_WORD), 0)
    ).drop("text")
    df = with_column_evaluated_once(
        df, "initials", F.transform("words", lambda word: F.ascii(word))
    )
    df = with_column_evaluated_once(
        df, "literal", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    df = with_column_evaluated_once(
        df, "typed", F.transform("literal", mask_number_or_unit)
    )
    return with_column_evaluated_once(df, "named", F.transform("typed", mask_name))


def _is_numeral(idx: Column) -> Column:
    return (F.get("initials", idx) <= ord("9")) & (F.get("initials", idx) >= ord("0"))


def _is_unit_start(reading: str, key: Column, idx: Column) -> Column:
    """Return whether a word starts a match unit, rather than continuing a name or a spelled-out number."""
    may_continue = key.isin(_NUMBER, _NAME) & key.eqNullSafe(F.get(reading, idx - 1))
    return ~may_continue | _is_numeral(idx)


def _build_match_units(reading: str) -> Column:
    """Build the match units for one mode. Each has a `key`, a `start` word index, and its words as `value`."""
    start_positions = F.transform(
        reading, lambda key, idx: F.when(_is_unit_start(reading, key, idx), idx)
    )

    def build_units(starts: Column) -> Column:
        def build_unit(start: Column, end: Column) -> Column:
            value = F.transform(
                F.slice("words", start + 1, end - start), lambda word: F.lower(word)
            )
            return F.struct(
                F.get(reading, start).alias("key"),
                start.alias("start"),
                value.alias("value"),
            )

        return F.zip_with(
            starts,
            F.slice(F.array_append(starts, F.size("words")), 2, F.size(starts)),
            build_unit,
        )

    return F.transform(F.array(F.array_compact(start_positions)), build_units)[0]


def _with_window_hashes(df: DataFrame, widths: list[int]) -> DataFrame:
    """Add the `position` and hash (`run`) of each sliding window of `width` consecutive `keys`.

    Unrolling the hash expression for each of the `widths` lets it run in generated code without copying the window.
    """
    hash_exprs = [
        f"xxhash64({', '.join(f'get(keys, position + {idx})' for idx in range(width))})"
        for width in widths
    ]
    window_hash = F.coalesce(
        *(
            F.when(F.col("width") == w, F.expr(expr))
            for w, expr in zip(widths, hash_exprs)
        ),
        F.lit(0),
    )
    positions = F.expr("IF(size(keys) >= width, sequence(0, size(keys) - width), NULL)")
    return df.withColumn("position", F.explode(positions)).withColumn(
        "run", window_hash
    )


def _find_alignments(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Collect the `starts` of matching item windows per document, `item`, match mode (`reading`) and `offset`."""
    widths = collect_widths(items)
    num_fixed_words = F.size(
        F.filter(
            F.slice("keys", F.col("position") + 1, F.col("width")),
            lambda key: ~key.isin(*_SLOTS),
        )
    )
    window_index = (
        _with_window_hashes(items.withColumn("keys", F.col("wanted.key")), widths)
        .where((F.col("reading") == 0) | (num_fixed_words >= _MIN_FIXED_WORDS))
        .selectExpr(
            "run ^ reading AS run", "item", "position AS place", "size(keys) AS length"
        )
    )
    templates = (
        F.filter(mode, lambda key, idx: _is_unit_start(mode, key, idx))
        for mode in _MATCH_MODES[1:]
    )
    document_keys = (
        _with_word_keys(texts)
        .select(
            "doc_id",
            F.posexplode(F.array("literal", *templates)).alias("reading", "keys"),
        )
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    return (
        _with_window_hashes(document_keys, widths)
        .selectExpr(
            "doc_id",
            "reading",
            "position",
            "run ^ reading AS run",
            "size(keys) AS text_length",
        )
        .join(lookup(window_index, "windows"), "run")
        .where(
            (F.col("length") >= _MIN_FIXED_WORDS)
            | (F.col("length") == F.col("text_length"))
        )
        .groupBy(
            "doc_id",
            "item",
            "reading",
            "length",
            (F.col("position") - F.col("place")).alias("offset"),
        )
        .agg(F.collect_set("place").alias("starts"))
    )


def _with_document_units(texts: DataFrame, alignments: DataFrame) -> DataFrame:
    """Add `found`, the document's units at the item's positions. Each candidate document is re-tokenized once."""
    hits = F.collect_list(F.struct("item", "reading", "offset", "length", "starts"))
    hits_by_doc = alignments.groupBy("doc_id").agg(hits.alias("hits"))
    extra_bytes = 64 * F.size("hits") + 4 * F.size(F.flatten("hits.starts"))
    candidates = _with_word_keys(
        texts.join(lookup(hits_by_doc, "alignments", extra_bytes), "doc_id")
    )

    def attach_units(hit: Column) -> Column:
        positions = F.sequence(F.lit(0), hit.length - 1)
        units = F.get("readings", hit.reading)
        return hit.withField(
            "found",
            F.transform(
                positions, lambda position: F.get(units, hit.offset + position)
            ),
        )

    units_df = with_column_evaluated_once(
        candidates, "readings", F.array(*map(_build_match_units, _MATCH_MODES))
    )
    return units_df.select("doc_id", F.inline(F.transform("hits", attach_units)))


def _extend_alignments(alignments: DataFrame) -> DataFrame:
    """Emit each alignment with the positions `covered` by its own windows, and again extended to all matching windows.

    Both variants are scored, so an inconsistently restated list does not mask a verbatim match next to it.
    """

    def get_covered_positions(starts: Column) -> Column:
        windows = F.transform(
            starts, lambda start: F.sequence(start, start + F.col("width") - 1)
        )
        return F.sort_array(F.array_distinct(F.flatten(windows)))

    starts = F.sequence(F.lit(0), F.col("length") - F.col("width"))
    matching_starts = F.filter(
        starts,
        lambda start: F.array_min(F.slice("agreeing", start + 1, F.col("width"))),
    )
    compared_df = with_column_evaluated_once(
        alignments,
        "agreeing",
        F.zip_with("wanted.key", "found.key", lambda a, b: a.eqNullSafe(b)),
    )
    variants = F.array_distinct(
        F.array(
            get_covered_positions(F.col("starts")),
            get_covered_positions(matching_starts),
        )
    )
    return compared_df.withColumn("covered", F.explode(variants))


def _with_slot_consistency(alignments: DataFrame) -> DataFrame:
    """Add the slot `consistency` score and `reparameterised` flag, computed from each alignment's `matched` units.

    A name at either end of the item merges with any adjacent capitalised words. So a name is identified by its last
    word, a name that ends the item creates no binding, and a name counts as changed only if it has lost a word.
    """

    def build_binding(pair: Column) -> Column:
        is_name = pair.was.key == _NAME
        item_value, doc_value = (
            F.when(is_name, F.slice(unit.value, -1, 1)).otherwise(unit.value)
            for unit in (pair.was, pair.now)
        )
        return F.struct(
            is_name.alias("is_name"), item_value.alias("was"), doc_value.alias("now")
        )

    def creates_binding(pair: Column) -> Column:
        is_last = pair.was.start + F.size(pair.was.value) == F.col("n_words")
        return pair.was.key.isin(_NUMBER, _UNIT) | ((pair.was.key == _NAME) & ~is_last)

    def has_changed(pair: Column) -> Column:
        item_value = pair.was.value
        doc_value = pair.now.value
        return F.when(
            pair.was.key == _NAME, F.size(F.array_except(item_value, doc_value)) > 0
        ).otherwise(item_value != doc_value)

    name_bindings = F.filter("bindings", lambda binding: binding.is_name)
    bindings = F.array_distinct(
        F.transform(F.filter("matched", creates_binding), build_binding)
    )
    return with_column_evaluated_once(alignments, "bindings", bindings).withColumns(
        {
            "consistency": F.least(
                _binding_consistency(F.col("bindings")),
                _binding_consistency(name_bindings),
            ),
            "reparameterised": F.exists("matched", has_changed),
        }
    )


def _binding_consistency(bindings: Column) -> Column:
    num_distinct = F.least(
        *(F.size(F.array_distinct(bindings[side])) for side in ("was", "now"))
    )
    return F.coalesce(F.try_divide(num_distinct, F.size(bindings)), F.lit(1.0))
