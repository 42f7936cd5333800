"""Judge documents by weak supervision: rules vote or abstain, and the votes are weighed by estimated accuracy.

No single rule decides. Each says good, bad or nothing about a document, and expectation-maximisation over
the counts of all vote combinations estimates how often each rule votes for good, abstains or votes for bad on
good documents, how often on bad ones, and how many documents are good. A rule that speaks against many documents
which all others find good is thus learned to err, and no longer outweighs them. Abstentions count beside a vote for
bad, as bad documents leave more rules undecided; alone they speak against nothing. A document is kept if it is
more probably good than bad. There are at most 3 to the number of rules combinations, however many documents, so
only their counts are gathered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.tables import Scratch

_BLANKS = r" \t\n\u000B\u000C\r"

# rule: (condition for good, condition for bad); neither is an abstention
RULES = {
    "word_length": ("word_chars between 3 * n_words and 7 * n_words", "word_chars not between 2 * n_words and 12 * n_words"),
    "symbols": ("10 * n_symbols < n_words", "10 * n_symbols > 3 * n_words"),
    "repeated_words": ("10 * n_repeat_words < n_words", "10 * n_repeat_words > 3 * n_words"),
    "repeated_lines": ("n_dup_lines = 0 and n_lines > 1", "4 * n_dup_lines > n_lines"),
    "exclamations": ("20 * n_exclamations < n_words", "5 * n_exclamations > n_words"),
    "ended_paragraphs": ("10 * n_ended >= 9 * n_paragraphs", "10 * n_ended < 5 * n_paragraphs"),
}
VOTES = (1, 0, -1)
GOOD_PRIOR, BAD_PRIOR = (490.0, 9.5, 0.5), (5.0, 2.0, 3.0)
"""Votes for good, abstentions and votes for bad that each rule is taken to have cast on good and on bad documents before
any is seen. Rules are written so as to speak against few good documents; some thousand documents can show otherwise."""
SHARE_PRIOR = (8.0, 2.0)
ITERATIONS = 30


def measure(docs: DataFrame, text_column: str = "text", also: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The counts that rules look at, for each whole text, beside the columns `also`. Null has no words.

    Words are separated by white space. n_repeat_words counts the words in runs of three words that the text
    holds twice or more; n_dup_lines the lines with a word that equal an earlier line.
    """
    text = docs.select(*also, F.coalesce(F.col(text_column), F.lit("")).alias("__text"))
    bare = F.expr(f"trim(BOTH '{_BLANKS}' FROM __text)")
    split = text.select(
        *also, F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
        (F.char_length("__text") - F.char_length(F.regexp_replace("__text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.char_length("__text") - F.char_length(F.replace("__text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.split("__text", "\n").alias("all_lines"),
        F.filter("all_lines", lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "").alias("lines"))
    # runs of three words, in the order of their hashes, so that equal ones are neighbours
    runs = F.expr("""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> struct(xxhash64(word, words[i + 1], words[i + 2]) as run, i as i)))""")
    again = F.expr("transform(filter(runs, (r, k) -> r.run = get(runs, k - 1).run or r.run = get(runs, k + 1).run), r -> r.i)")
    # a line goes on in the next one if the first word there had no room within the text's width
    bare_lines = F.expr(f"transform(all_lines, line -> trim(BOTH '{_BLANKS}' FROM line))")
    width = F.array_max(F.transform("bare_lines", F.char_length))
    paragraph_ends = F.expr("""filter(bare_lines, (line, i) -> line != '' and (coalesce(get(bare_lines, i + 1), '') = ''
        or char_length(line) + 1 + char_length(substring_index(get(bare_lines, i + 1), ' ', 1)) <= width))""")
    ended = F.filter("paragraph_ends", lambda line: F.substring(line, -1, 1).isin(".", "!", "?", '"'))
    split = split.withColumn("bare_lines", bare_lines).withColumn("width", width).withColumn("paragraph_ends", paragraph_ends)
    return split.withColumn("runs", runs).withColumn("again", again).select(
        *also, F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(F.transform("again", lambda i: F.array(i, i + 1, i + 2))))).cast("long").alias("n_repeat_words"),
        "n_exclamations", F.size("lines").cast("long").alias("n_lines"),
        F.size("paragraph_ends").cast("long").alias("n_paragraphs"), F.size(ended).cast("long").alias("n_ended"))


def _votes() -> list[Column]:
    return [F.expr(f"case when {good} then 1 when {bad} then -1 else 0 end").alias(f"vote_{name}") for name, (good, bad) in RULES.items()]


def _weights(habits: list[tuple[list[float], list[float]]]) -> list[dict[int, float]]:
    """For each rule, what each of VOTES adds to the log odds that a document is good."""
    return [{vote: math.log(g / b) for vote, g, b in zip(VOTES, good, bad, strict=True)} for good, bad in habits]


def _good_probability(share: float, habits: list[tuple[list[float], list[float]]]) -> Column:
    """Probability that a document is good, given its votes. Abstentions count only where some rule votes for bad."""
    log_odds, undecided, against = F.lit(math.log(share / (1 - share))), F.lit(0.0), F.lit(False)
    for name, weight in zip(RULES, _weights(habits), strict=True):
        vote = F.col(f"vote_{name}")
        log_odds += F.when(vote > 0, weight[1]).when(vote < 0, weight[-1]).otherwise(0.0)
        undecided += F.when(vote == 0, weight[0]).otherwise(0.0)
        against |= vote < 0
    return 1 / (1 + F.exp(-log_odds - F.when(against, undecided).otherwise(0.0)))


def estimate(votes: DataFrame) -> tuple[float, list[tuple[list[float], list[float]]]]:
    """The share of good documents, and for each rule the shares of VOTES on good and on bad ones, by expectation-maximisation."""
    names = [f"vote_{name}" for name in RULES]
    combinations = [(row[:-1], row[-1]) for row in votes.groupBy(*names).agg(F.count("*").alias("n")).collect()]  # at most 3 ** rules rows

    def shares(counts: Sequence[float]) -> list[float]:
        return [n / sum(counts) for n in counts]

    share, habits = shares(SHARE_PRIOR)[0], [(shares(GOOD_PRIOR), shares(BAD_PRIOR))] * len(RULES)
    for _ in range(ITERATIONS):
        weights, totals = _weights(habits), list(SHARE_PRIOR)
        counts = [(list(GOOD_PRIOR), list(BAD_PRIOR)) for _ in RULES]
        for cast, n in combinations:
            good = n / (1 + math.exp(-math.log(share / (1 - share)) - sum(weight[vote] for weight, vote in zip(weights, cast, strict=True))))
            for kind, part in enumerate((good, n - good)):
                totals[kind] += part
                for count, vote in zip(counts, cast, strict=True):
                    count[kind][VOTES.index(vote)] += part
        before, share, habits = [[share], *(side for habit in habits for side in habit)], shares(totals)[0], [(shares(g), shares(b)) for g, b in counts]
        after = [[share], *(side for habit in habits for side in habit)]
        if max(abs(x - y) for one, other in zip(before, after, strict=True) for x, y in zip(one, other, strict=True)) < 1e-3:
            break
    return share, habits


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed, good_probability and kept to measured texts.

    Texts of fewer than 50 words, or with more than half of their words in repeated runs, are never kept.
    """
    voted = measured.select("*", *_votes())
    probability = _good_probability(*estimate(voted))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return voted.withColumns({"base_failed": failed, "good_probability": probability}).withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))


def keep_good(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """The documents that `judge` keeps, with all their columns.

    Documents are written once with their counts, from which the rules' accuracies are learned, and then filtered, so
    no text is shuffled.
    """
    rows = docs.select(F.col(text_column).alias("__text"), F.struct("*").alias("__row"))
    measured = Scratch(docs.sparkSession, "quality").write("measured", measure(rows, "__text", ("__row",)))
    return judge(measured).where("kept").select("__row.*")


def run_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document."""
    measured = measure(spark.read.parquet(f"{tables_dir}/documents.parquet")).checkpoint()
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")
