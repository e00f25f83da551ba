"""Rule-based quality filtering with a ledger of rule failures.

Every rule is evaluated once per document. The ledger keeps what was measured and
one bit for each failed rule, so a policy (a set of rules) is applied by a mask,
and a changed policy or an ablation needs no second look at the texts. Everything
here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
PHRASE = 5
"""Words in the windows that count as repeated."""

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "shouting": "2 * n_exclaims > n_words",
}
"""The condition under which a document fails each rule. A rule's bit is its place; add new rules at the end."""

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "short_words", "long_words",
           "shouting"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measurements, and ``failed``, the bits of the failed rules.

    Words end at white space. ``word_chars`` counts the characters in words,
    ``n_symbols`` characters such as ``#`` and ``|``, ``n_dup_lines`` lines that have
    a word and equal an earlier line, and ``n_repeat_words`` the words that lie in
    five-word windows found more than once in the text. A null text measures 0
    throughout; it and an empty one fail ``few_words`` alone.

    Windows are compared by hashes of at least 40 bits, within one text.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim("text", F.lit(WHITE))
    has_word = lambda line: F.btrim(line, F.lit(WHITE)) != ""
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.when(bare != "", F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
        _count_chars("text", SYMBOLS).alias("n_symbols"), _count_chars("text", "!").alias("n_exclaims"))
    counted = split.select(
        "doc_id", "n_symbols", "n_exclaims", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.ceil(F.log2(F.size("words") + 1)).cast("int").alias("bits"), _phrases("words").alias("phrases"))
    measured = (_repeated_words(counted, "phrases", "bits").drop("phrases", "bits"))
    failed = sum((F.when(F.expr(test), 1 << bit).otherwise(0) for bit, test in enumerate(RULES.values())), F.lit(0))
    return measured.select("doc_id", *MEASURES, "n_lines", "n_exclaims", failed.cast("long").alias("failed"))


def _count_chars(text: str, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def _phrases(words: str) -> Column:
    """A hash for every window of ``PHRASE`` words, followed by the window's place in the low bits."""
    bits = F.ceil(F.log2(F.size(words) + 1)).cast("int")
    places = F.sequence(F.lit(0), F.size(words) - PHRASE)
    window = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(PHRASE)))
    marked = F.transform(places, lambda i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long")))
    return F.when(F.size(words) >= PHRASE, F.sort_array(marked)).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(df: DataFrame, phrases: str, bits: str) -> DataFrame:
    """Adds ``n_repeat_words``: equal windows are neighbours in the sorted array."""
    own = lambda x: F.call_function("shiftright", x, F.col(bits))
    beside = lambda x, i: F.coalesce(own(x) == own(F.get(phrases, i)), F.lit(False))
    repeated = df.withColumn("repeated", F.filter(phrases, lambda x, i: beside(x, i - 1) | beside(x, i + 1)))
    place = lambda x: (x - F.call_function("shiftleft", own(x), F.col(bits))).cast("int")
    covered = F.flatten(F.transform("repeated", lambda x: F.sequence(place(x), place(x) + (PHRASE - 1))))
    return repeated.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("repeated")


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it removes (kept without the rule)."""
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    fails = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("failed", "count", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(fails, F.col("count"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only_this")))
