"""Find benchmark items in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so that a question with
other values keeps its template. Windows of template words are hashed and
joined; then the values that stood in the placeholders are compared: they may
differ from the item's, but the same value must always be replaced alike, and
most words have to stay. Windows of the plain words in lower case are joined as
well, so that a verbatim copy is found whatever was taken for a value in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoption_mart.session import store

WINDOW_WORDS = 5
MIN_SIMILARITY = 0.8
# How many different names, and values of any kind, may be replaced for each word
# of an item. German writes all nouns like names: a sentence that shares only the
# small words between them is another sentence.
MAX_RENAMED, MAX_REPLACED = 1 / 6, 1 / 2
# Benchmark windows that are sent to every executor; more are shuffled instead.
BROADCAST_WINDOWS = 1_000_000

# Control characters mark the placeholder types; texts have them removed first.
# A capitalised word is a name inside a sentence; elsewhere it may be any word.
NAME, NUMBER, UNIT, CAPITALISED = "\x01", "\x02", "\x03", "\x04"
MARKERS = NAME + NUMBER + UNIT + CAPITALISED
INSIDE = r"[\p{L}\p{N}]"
NAME_PATTERN = rf"(?<=\p{{Ll}} )(?=\p{{Lu}}\p{{Ll}})({INSIDE}+)"
CAPITALISED_PATTERN = rf"(?<![\p{{L}}\p{{N}}{MARKERS}])(?=\p{{Lu}}\p{{Ll}})({INSIDE}+)"
# The space between two words of one name.
NAME_SPACE = rf"(?:\G(?!^)|(?=[{NAME}{CAPITALISED}]))([^ ]+) {NAME}"
NUMBER_PATTERN = rf"(?<!{INSIDE})(\p{{N}}+(?:[.,]\p{{N}}+)*)(?!\p{{N}})"
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr ms "
         "inches feet yards miles metres meters kilometres kilometers grams kilograms pounds ounces "
         "litres liters gallons seconds minutes hours days weeks months years "
         "dollars euros cents percent degrees").split()


def template_words(text: Column) -> Column:
    """The text's words in lower case, with a marker before each value."""
    unit = rf"({NUMBER}[\p{{N}}.,]*[ -]?)((?i:{'|'.join(UNITS)}))(?!{INSIDE})"
    text = F.regexp_replace(text, f"[{MARKERS}]", " ")
    text = F.regexp_replace(text, NUMBER_PATTERN, f" {NUMBER}$1")
    text = F.regexp_replace(text, unit, f"$1 {UNIT}$2")
    text = F.regexp_replace(text, NAME_PATTERN, f"{NAME}$1")
    text = F.regexp_replace(text, CAPITALISED_PATTERN, f"{CAPITALISED}$1")
    # A point or comma belongs to a word only between digits.
    parts = rf"(?:[^\p{{L}}\p{{N}}{MARKERS}.,]|(?<!\p{{N}})[.,]|[.,](?!\p{{N}}))+"
    return F.array_remove(F.split(F.lower(text), parts), "")


def is_value(word: Column) -> Column:
    return word < chr(ord(max(MARKERS)) + 1)


def plain(word: Column) -> Column:
    """The word without its marker."""
    return F.when(is_value(word), F.substring(word, 2, 2**31 - 1)).otherwise(word)


def joined_names(words: Column) -> Column:
    """The words with each name of several words as one, joined by underscores."""
    return F.array_remove(F.split(F.regexp_replace(F.array_join(words, " "), NAME_SPACE, "$1_"), " "), "")


def template_hash(word: Column) -> Column:
    """Hash of a word, or of its placeholder if it is a value."""
    kind = F.when(word.startswith(CAPITALISED), NAME).otherwise(F.substring(word, 1, 1))
    return F.xxhash64(F.when(is_value(word), kind).otherwise(word))


def plain_hash(word: Column) -> Column:
    return F.xxhash64(plain(word))


def run_starts(words: Column, length: Column) -> Column:
    """Places, from 1, at which a run of ``length`` words starts; none in a shorter text."""
    last = F.size(words) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def document_windows(words: DataFrame, short_lengths: list[int]) -> DataFrame:
    """``doc`` and ``window``: the hashes of all runs in ``words``, as templates and as plain words.

    ``short_lengths`` are the lengths of items shorter than a window. A single
    word is only looked for in texts that consist of it.
    """
    # Each step is a column of its own, so that it is worked out once per text.
    hashed = (words.withColumn("names", joined_names(F.col("words")))
              .select("doc", F.transform("names", template_hash).alias("template"),
                      F.transform("words", plain_hash).alias("plain")))

    def codes(column: str, length: int) -> Column:
        return F.transform(run_starts(F.col(column), F.lit(length)), lambda start: F.xxhash64(F.slice(column, start, length)))

    windows = F.array_union(codes("template", WINDOW_WORDS), codes("plain", WINDOW_WORDS))
    for length in short_lengths:
        windows = F.array_union(windows, codes("plain", length) if length > 1 else F.when(
            F.size("plain") == 1, codes("plain", 1)).otherwise(F.array().cast("array<bigint>")))
    # The filter that Spark derives from a plain explode would work out all windows again for each of them.
    return hashed.select("doc", windows.alias("windows")).select("doc", F.explode_outer("windows").alias("window"))


def placed_windows(words: DataFrame, key: str, template: bool) -> DataFrame:
    """One row per run of words: ``key``, its place ``at``, its hash ``window`` and its ``words``.

    A text with fewer words than a window is one run, unless it is read as a template.
    """
    named = words.select(key, (joined_names(F.col("words")) if template else F.col("words")).alias("words"))
    hashed = named.withColumn("hashes", F.transform("words", template_hash if template else plain_hash))
    length = F.lit(WINDOW_WORDS) if template else F.least(F.size("words"), F.lit(WINDOW_WORDS))
    return (hashed.select("*", length.alias("length"))
            .select("*", F.explode_outer(run_starts(F.col("words"), F.col("length"))).alias("at")).where("at is not null")
            .select(key, "at", F.xxhash64(F.slice("hashes", F.col("at"), F.col("length"))).alias("window"),
                    F.slice("words", F.col("at"), F.col("length")).alias("words")))


def consistent_places(passage_windows: str, item_size: str) -> Column:
    """The places among a passage's windows whose values are unchanged or replaced alike.

    A number, unit or name replaced in two ways, or too many replaced ones,
    leave only the unchanged windows. A capitalised word that may be no name
    leaves out just its own.
    """
    slots = F.flatten(F.col(f"{passage_windows}.slots"))
    pairs = F.array_distinct(F.transform(slots, lambda slot: F.struct(slot["old"], slot["new"], slot["name"])))
    replaced = F.filter(pairs, lambda pair: pair["old"] != pair["new"])
    # "Then Mary Smith" and "Mary Smith" are one name.
    names = F.array_distinct(F.transform(F.filter(replaced, lambda pair: pair["name"]),
                                         lambda pair: F.substring_index(pair["old"], "_", -1)))
    item_words = F.col(item_size) + (WINDOW_WORDS - 1)
    too_many = ((F.size(replaced) > MAX_REPLACED * item_words)
                | (F.size(names) > MAX_RENAMED * item_words))
    olds = F.transform(pairs, lambda pair: pair["old"])
    torn = F.when(F.size(olds) > F.size(F.array_distinct(olds)), F.array_distinct(F.filter(
        olds, lambda old: F.size(F.filter(olds, lambda other: other == old)) > 1))).otherwise(F.array().cast("array<string>"))
    fixed = F.transform(F.filter(slots, lambda slot: slot["fixed"]), lambda slot: slot["old"])

    def counts(window: Column, torn: Column, broken: Column) -> Column:
        unchanged = F.forall(window["slots"], lambda slot: slot["old"] == slot["new"])
        return unchanged | ~(broken | F.exists(window["slots"], lambda slot: F.array_contains(torn, slot["old"])))

    # A one-element array names what all windows share, so that it is worked out once per passage.
    shared = F.transform(F.array(torn), lambda torn: F.struct(
        torn.alias("torn"), (too_many | F.arrays_overlap(torn, fixed)).alias("broken")))
    return F.flatten(F.transform(shared, lambda all_: F.transform(
        F.filter(passage_windows, lambda window: counts(window, all_["torn"], all_["broken"])), lambda window: window["at"])))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``id_col``, ``item_id_col`` and ``similarity``: the share of the
    item's windows found in the document, word for word or with consistently
    replaced values, at least ``MIN_SIMILARITY``. An item with fewer words than
    a window is found where all its words stand together; one of a single word
    only in documents that consist of it. Null and empty texts match nothing;
    null ids take no part; rows repeated in either table are reported once.
    """
    items = benchmark.select(F.col(item_id_col).alias("item"), template_words(F.col(item_text_col)).alias("words")).dropna()
    items = store(placed_windows(items, "item", False).withColumn("template", F.lit(False))
                  .union(placed_windows(items, "item", True).withColumn("template", F.lit(True))).distinct(), "benchmark-windows")
    sizes = items.groupBy("item", "template").agg(F.countDistinct("at").alias("item_size"))
    short = items.where(F.size("words") < WINDOW_WORDS).select(F.size("words").alias("n")).distinct()
    known = items.select("window", "item", "template", "at").distinct()
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text")).dropna()
    words = texts.select("doc", template_words(F.col("doc_text")).alias("words"))
    likely = store(document_windows(words, sorted(row.n for row in short.collect())).join(known, "window")
                   .groupBy("doc", "item", "template").agg(F.countDistinct("at").alias("n"))
                   .join(sizes, ["item", "template"]).withColumn("similarity", F.col("n") / F.col("item_size"))
                   .where(F.col("similarity") >= MIN_SIMILARITY), "likely-matches")
    verbatim = likely.where(~F.col("template")).select("doc", "item", "similarity")

    # Only documents that hold an item's template, but not its words, have their values compared.
    open_pairs = likely.where("template").join(verbatim, ["doc", "item"], "left_anti").select("doc", "item", "item_size")
    suspects = words.join(open_pairs.select("doc").distinct(), "doc", "left_semi")
    slots = F.transform(F.filter(F.arrays_zip("item_words", "doc_words"), lambda pair: is_value(pair["item_words"])),
                        lambda pair: F.struct(
                            plain(pair["item_words"]).alias("old"), plain(pair["doc_words"]).alias("new"),
                            (~pair["item_words"].startswith(CAPITALISED)).alias("fixed"),
                            (pair["item_words"].startswith(NAME) | pair["item_words"].startswith(CAPITALISED)).alias("name")))
    found = placed_windows(suspects, "doc", True).withColumnsRenamed({"at": "doc_at", "words": "doc_words"})
    passages = (found.join(items.where("template").withColumnRenamed("words", "item_words"), "window")
                .join(open_pairs, ["doc", "item"])
                .groupBy("doc", "item", "item_size", (F.col("doc_at") - F.col("at")).alias("shift"))
                .agg(F.collect_set(F.struct("at", slots.alias("slots"))).alias("found")))
    replaced = (passages.select("doc", "item", "item_size", F.explode(consistent_places("found", "item_size")).alias("place"))
                .groupBy("doc", "item", "item_size").agg(F.countDistinct("place").alias("n"))
                .select("doc", "item", (F.col("n") / F.col("item_size")).alias("similarity"))
                .where(F.col("similarity") >= MIN_SIMILARITY))
    return verbatim.union(replaced).select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "similarity")
