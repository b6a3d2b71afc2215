"""Documents that hold a benchmark item, its numbers, units and names changed or not.

Texts become templates: numbers, units and names (words with a capital) turn
into typed placeholders. Windows of five template words
are hash-joined with those of the benchmark. Where most of an item's windows are
found, the values behind the placeholders are compared: a question with new
parameters replaces each old value by one new value throughout, while text that
only happens to have the same shape does not. A document may hold a question
several times with different values, so each occurrence is also checked alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.common import ROW_KEY, broadcast_if_small, with_row_key, written

WINDOW_WORDS = 5
MOST_BROADCAST_WINDOWS = 2_000_000
MOST_BROADCAST_DOCS = 1_000_000

# Words taken for units of measure. Those that are common words too, such as "in", are left out.
UNITS = (
    "mm cm km ft mi mg kg lb oz ml gal sec hr hz kb mb gb tb kw "
    "meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters litres "
    "seconds minutes hours days weeks months years percent dollars euros cents "
    "meter metre kilometer kilometre mile foot inch gram kilogram pound ounce liter litre "
    "minute hour day week month year dollar euro cent"
).split()

# First and last capital letter of the Latin, Greek and Cyrillic alphabets, by code point.
CAPITALS = ((0x41, 0x5A), (0xC0, 0xDE), (0x391, 0x3A9), (0x400, 0x42F))


# Separators inside a number, and spaces between words with a capital. A letter that texts hardly use takes their place.
INSIDE_VALUES = r"[.,'\u2019](?<=\p{N}.)(?=\p{N})| (?=\p{Lu}\p{Ll})(?<=\p{Lu}\p{Ll}{1,30} )"
JOINT = "\u01c0"


def plain_words(text: Column) -> Column:
    """The runs of letters and digits in a text. An empty string may come first and last.

    A number with its separators is one word, and so is a name of several words,
    since a new value may have more or fewer parts than the old one.
    """
    return F.split(F.regexp_replace(F.coalesce(text, F.lit("")), INSIDE_VALUES, JOINT), r"[^\p{L}\p{N}]+")


def template_words(words: Column) -> Column:
    """A number for each word: 0 for all numbers, 1 for all names, 2 for all units, else the word's hash.

    Words with a capital and a small letter count as names, so the first word of
    a sentence does too. A word all in capitals counts as the same word in small
    letters, since whole passages may be written that way.
    """

    def plain(word: Column) -> Column:
        return F.when(word.isin(UNITS), F.lit(2).cast("long")).otherwise(F.xxhash64(word))

    def kind(word: Column) -> Column:
        first = F.ascii(word)
        capital = F.lit(False)
        for low, high in CAPITALS:
            capital = capital | first.between(low, high)
        lower = first.between(ord("a"), ord("z"))
        name = capital & (word != F.upper(word))
        return F.when(lower, plain(word)).when(first.between(ord("0"), ord("9")), F.lit(0)).when(name, F.lit(1)).otherwise(plain(F.lower(word)))

    return F.transform(words, kind)


def _starts(words: Column) -> Column:
    """Where the windows of ``words`` start; a shorter text has none."""
    last = F.size(words) - WINDOW_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _window_hash(template: Column, start: Column) -> Column:
    return F.xxhash64(*[template[start + n] for n in range(WINDOW_WORDS)])


def template_windows(table: DataFrame, key: str) -> DataFrame:
    """``key`` and the hash of each template window of ``text``."""
    split = table.select(key, template_words(plain_words(F.col("text"))).alias("template"))
    hashes = F.transform(_starts(F.col("template")), lambda i: _window_hash(F.col("template"), i))
    return split.select(key, F.explode(hashes).alias("window"))


def windows_with_values(table: DataFrame, key: str, values: str, place: str) -> DataFrame:
    """``template_windows`` with the five words behind each window as the array ``values``, and where it starts as ``place``."""
    own = table.select(key, F.filter(plain_words(F.col("text")), lambda w: w != "").alias("own"))
    split = own.select(key, "own", template_words(F.col("own")).alias("template"))
    window = F.transform(
        _starts(F.col("template")),
        lambda i: F.struct(_window_hash(F.col("template"), i).alias("window"), F.slice("own", i + 1, WINDOW_WORDS).alias(values), i.alias(place)),
    )
    return split.select(key, F.inline(window))


def _in_both_cases(benchmark: DataFrame) -> DataFrame:
    """Each item as it is and in small letters, told apart in the key ``item``.

    The second form is met by text without names to go by: all in small or all
    in capital letters.
    """
    known = benchmark.where("item_id is not null")
    forms = F.array(F.struct(F.lit(False).alias("small"), F.col("text")), F.struct(F.lit(True).alias("small"), F.lower("text").alias("text")))
    return known.select("item_id", F.inline(forms)).select(F.struct("item_id", "small").alias("item"), "text")


def _spans() -> Column:
    """The parts of a document in which a window's values are checked: all of it, and the occurrence of the item around it.

    Windows of one occurrence are about equally far from their places in the item,
    and two occurrences are at least an item's length apart. So these distances are
    cut into pieces of that length, once more shifted by half, in case a cut falls
    into an occurrence that has words added or left out.
    """
    nth = (F.col("doc_place") - F.col("item_place")) / F.col("item_words")
    spans = ((0, F.lit(0).cast("long")), (1, F.floor(nth)), (2, F.floor(nth + 0.5)))
    return F.array(*[F.struct(F.lit(cut).alias("cut"), n.alias("nth")) for cut, n in spans])


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it holds.

    Returns ``doc_id``, ``item_id``, the item's distinct ``item_windows``, and how
    many of them the document, or one occurrence in it, has with consistent values,
    as ``found_windows``: at least ``least_share``. Items shorter than a window hold no passage to
    look for and are never found; null texts are empty. Repeated rows count once.
    """
    items = written(windows_with_values(_in_both_cases(benchmark), "item", "item_values", "item_place").distinct(), "items")
    words = (F.max("item_place") + WINDOW_WORDS).alias("item_words")
    sizes = written(items.groupBy("item").agg(F.countDistinct("window").alias("item_windows"), words), "item-sizes")
    wanted = broadcast_if_small(written(items.select("item", "window").distinct(), "item-windows"), MOST_BROADCAST_WINDOWS)
    hits = template_windows(docs, "doc_id").join(wanted, "window").groupBy("doc_id", "item", "window").count()
    enough = F.col("found_windows") >= least_share * F.col("item_windows")
    alike = hits.groupBy("doc_id", "item").agg(F.count("*").alias("found_windows")).join(sizes, "item").where(enough)
    alike = written(alike.select("doc_id", "item", "item_windows", "item_words"), "alike")

    suspects = broadcast_if_small(written(alike.select("doc_id").distinct(), "suspects"), MOST_BROADCAST_DOCS)
    own = windows_with_values(docs.join(suspects, "doc_id", "left_semi"), "doc_id", "doc_values", "doc_place")
    met = own.join(broadcast_if_small(items, MOST_BROADCAST_WINDOWS), "window").join(alike, ["doc_id", "item"])
    met = met.select("doc_id", "item", "item_windows", "window", "item_values", "doc_values", F.explode(_spans()).alias("span")).distinct()
    met = written(met.withColumn("met", F.xxhash64("window", "item_values", "doc_values")), "met")

    changed = met.select("doc_id", "item", "span", "met", F.inline(F.arrays_zip("item_values", "doc_values")))
    changed = changed.select("doc_id", "item", "span", "met", F.lower("item_values").alias("old"), F.lower("doc_values").alias("new"))
    uses = changed.groupBy("doc_id", "item", "span", "old", "new").agg(F.count("*").alias("n"))
    best = Window.partitionBy("doc_id", "item", "span", "old").orderBy(F.desc("n"), "new")
    other = uses.withColumn("rank", F.row_number().over(best)).where("rank > 1").select("doc_id", "item", "span", "old", "new")
    broken = changed.join(other, ["doc_id", "item", "span", "old", "new"], "left_semi").select("doc_id", "item", "span", "met").distinct()
    consistent = met.join(broken, ["doc_id", "item", "span", "met"], "left_anti")
    found = consistent.groupBy("doc_id", "item", "span", "item_windows").agg(F.countDistinct("window").alias("found_windows"))
    best_form = F.max(F.struct("found_windows", "item_windows")).alias("best")
    pairs = found.where(enough).groupBy("doc_id", F.col("item.item_id").alias("item_id")).agg(best_form)
    return pairs.select("doc_id", "item_id", "best.item_windows", "best.found_windows")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns kept."""
    rows = with_row_key(docs)
    found = contaminated(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), benchmark, least_share)
    found = written(found.select(F.col("doc_id").alias(ROW_KEY)).distinct(), "contaminated")
    return rows.join(broadcast_if_small(found, MOST_BROADCAST_DOCS), ROW_KEY, "left_anti").select(*docs.columns)
