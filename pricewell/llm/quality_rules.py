"""Quality rules on text statistics, with robust outlier detection.

Column expressions only. Plain rules reject documents that are too short or
repeat themselves. Every other document is described by a vector of four
transformed statistics. For each language and source, a minimum-covariance-
determinant estimate (centre and spread of the three quarters of the documents
that lie closest together) says what is usual there, and documents far from it
by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.columns import bind, free_name
from pricewell.session import broadcast_if_small, materialize, stage

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The vector is kept in whole thousandths, so that its sums are exact and the
# same however Spark orders them.
_UNIT = 1000
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
# Deviation that is harmless in any group, per feature. It keeps the estimate
# regular where a statistic is constant, such as text without any symbol.
TOLERANCE = {"word_length": 0.08, "symbols": 0.25, "repeated_lines": 0.1, "repeated_words": 0.08}
# Share of a group that the estimate rests on.
CORE_SHARE = 0.75
# Squared distance that a normal vector of four values exceeds once in a million.
MAX_DISTANCE = 33.4
# Groups with fewer documents share an estimate with the other small ones of their language.
MIN_GROUP = 100
# Each group's estimate is refined from several starts: its medians, and this
# many small parts of its documents.
PARTS = 2
PART_SHARE = 0.05
# A start has settled when a step lowers the logarithm of its determinant by less than this.
SETTLED = 0.01
# At most this many group estimates (about 200 bytes each) are broadcast.
MAX_BROADCAST_GROUPS = 50_000


def _repeated_words(words: Column) -> Column:
    """How many words lie in 8-word windows that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        # Sorted starts of repeated windows: each covers the words up to the next one, 8 at most.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")),
            lambda s: s["n"],
        )

    def repeated(sorted_: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(sorted_, i)["h"] == F.get(sorted_, j)["h"], F.lit(False))

        marked = F.filter(sorted_, lambda w, i: same(i, i - 1) | same(i, i + 1))
        return covered(F.array_sort(F.transform(marked, lambda w: w["at"])))

    def paired(hashes: Column, apart: int) -> Column:
        later = F.slice(hashes, F.lit(apart + 1), F.size(hashes))
        return F.zip_with(hashes, later, lambda x, y: F.xxhash64(x, y))

    def found(windows: Column) -> Column:
        numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        # Most texts repeat no window, which the set of hashes shows at once.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            bind(F.sort_array(numbered), repeated)
        )

    # Hashes of 1, 2, 4 and then 8 words in a row, each from two of the step before.
    by_2 = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: paired(h, 1))
    by_8 = bind(bind(by_2, lambda h: paired(h, 2)), lambda h: paired(h, 4))
    whole = F.slice(by_8, F.lit(1), F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) > WINDOW, bind(whole, found)).otherwise(F.lit(0))


def text_statistics(text: Column) -> Column:
    """A struct of the counts the rules use; a null text counts as empty."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    # The gaps before the first and after the last word leave empty strings.
    words = F.array_remove(F.split(whole, WORD_GAP), "")

    def counts(t: Column, w: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    return bind(whole, lambda t: bind(words, lambda w: counts(t, w)))


def _measured(text: Column) -> Column:
    """The statistics as a generated column, so that a later filter reuses them instead of counting again."""
    return F.explode(F.array(text_statistics(text))).alias("stats")


def base_failed(s: Column) -> Column:
    """Whether the plain rules reject a document with these statistics."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def _vector(s: Column) -> Column:
    """The transformed statistics in thousandths, as a struct named by FEATURES."""
    n = F.greatest(s["n_words"], F.lit(1)).cast("double")
    values = {
        "word_length": F.log(F.greatest(s["word_chars"], F.lit(1)) / n),
        "symbols": F.log(1 + 20 * s["n_symbols"] / n),
        "repeated_lines": F.sqrt(s["n_dup_lines"] / n),
        "repeated_words": s["n_repeat_words"] / n,
    }
    return F.struct(*[F.round(values[f] * _UNIT).cast("long").alias(f) for f in FEATURES])


def _distance(vector: Column, model: Column) -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor of the spread."""
    solved: list[Column] = []
    for i, f in enumerate(FEATURES):
        rest = vector[f] / float(_UNIT) - model[f"m{i}"]
        for j in range(i):
            rest = rest - model[f"l{i}{j}"] * solved[j]
        solved.append(rest / model[f"l{i}{i}"])
    total = solved[0] * solved[0]
    for z in solved[1:]:
        total = total + z * z
    return total


def _factor(groups: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and log-determinant of the spread, from a group's count, sums and products."""
    p = range(len(FEATURES))
    out = groups.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") / _UNIT for i in p})
    for i in p:
        for j in range(i + 1):
            # A core of the closest 75 % understates the spread of normal data by about a third.
            value = 1.5 * (F.col(f"p{i}{j}") / F.col("n") / _UNIT / _UNIT - F.col(f"m{i}") * F.col(f"m{j}"))
            if i == j:
                value = F.greatest(value, F.lit(0.0)) + TOLERANCE[FEATURES[i]] ** 2
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                entry = F.sqrt(F.greatest(value, F.lit(TOLERANCE[FEATURES[i]] ** 2 / 4)))
            else:
                entry = value / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", entry)
    return out.select(
        "cell",
        "start",
        F.struct(*[f"m{i}" for i in p], *[f"l{i}{j}" for i in p for j in range(i + 1)]).alias("model"),
        sum(2 * F.log(f"l{i}{i}") for i in p).alias("determinant"),
    )


def _sums(vectors: DataFrame) -> DataFrame:
    """Count, sums and products of the vectors v by cell and start."""
    p = range(len(FEATURES))
    v = [F.col("v")[f] for f in FEATURES]
    return vectors.groupBy("cell", "start").agg(
        F.count("*").alias("n"),
        *[F.sum(v[i]).alias(f"s{i}") for i in p],
        *[F.sum(v[i] * v[j]).alias(f"p{i}{j}") for i in p for j in range(i + 1)],
    )


def _cell(lang: Column, source: Column, level: Column) -> Column:
    """Name of the group whose estimate a document uses: 2 its source, 1 its language, 0 all."""
    null = F.lit("\x02")
    return F.concat_ws(
        "\x01",
        level.cast("string"),
        F.when(level > 0, F.coalesce(lang.cast("string"), null)),
        F.when(level > 1, F.coalesce(source.cast("string"), null)),
    )


class QualityModel:
    """What is usual in each language and source, fitted on every document's statistics."""

    def __init__(self, statistics: DataFrame):
        """`statistics` has lang, source and stats (see text_statistics) of all documents, stored."""
        passed = statistics.where(~base_failed(F.col("stats"))).select(
            "lang", "source", _vector(F.col("stats")).alias("v")
        )
        sources = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
        small = sources.where(F.col("n") < MIN_GROUP).groupBy(F.col("lang").alias("small_lang"))
        small = small.agg(F.sum("n").alias("n_small"))
        same_lang = F.col("lang").eqNullSafe(F.col("small_lang"))
        self.levels = materialize(
            sources.join(small, same_lang, "left").select(
                "lang",
                "source",
                F.when(F.col("n") >= MIN_GROUP, 2).when(F.col("n_small") >= MIN_GROUP, 1).otherwise(0).alias("level"),
            )
        )
        placed = stage(self._with_cell(passed).select("cell", "v"), "quality-vectors")
        medians = placed.groupBy("cell").agg(
            # The values are whole thousandths, so the exact median keeps a bounded table of counts.
            *[F.percentile(F.col("v")[f], F.lit(0.5)).alias(f"x{i}") for i, f in enumerate(FEATURES)]
        )
        p = range(len(FEATURES))
        starts = medians.select(
            "cell",
            F.lit(0).alias("start"),
            F.lit(1).cast("long").alias("n"),
            *[F.col(f"x{i}").alias(f"s{i}") for i in p],
            *[(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in p for j in range(i + 1)],
        )
        part = F.floor(F.pmod(F.xxhash64("v"), F.lit(1000)) / (1000 * PART_SHARE)).cast("int") + 1
        parts = _sums(placed.withColumn("start", part).where(F.col("start") <= PARTS))
        self.models = self._least_determinants(placed, materialize(_factor(starts.unionByName(parts))))

    def _least_determinants(self, placed: DataFrame, starts: DataFrame) -> DataFrame:
        """Refine every start until its determinant stops falling; the least one of each cell."""
        moving, settled = materialize(_factor(self._core_sums(placed, starts))), []
        while not moving.isEmpty():
            before = moving.select("cell", "start", F.struct("model", "determinant").alias("before"))
            refined = _factor(self._core_sums(placed, moving)).join(before, ["cell", "start"])
            refined = materialize(
                refined.withColumn("falls", F.col("determinant") < F.col("before.determinant") - SETTLED)
            )
            settled.append(refined.where("NOT falls").select("cell", "before.*"))
            moving = refined.where("falls").drop("before", "falls")
        every = reduce(DataFrame.unionByName, settled) if settled else starts.select("cell", "model", "determinant")
        return materialize(every.groupBy("cell").agg(F.min_by("model", F.struct("determinant", "model")).alias("model")))

    def _with_cell(self, rows: DataFrame) -> DataFrame:
        levels = self.levels.select(
            F.col("lang").alias("level_lang"), F.col("source").alias("level_source"), F.col("level")
        )
        same = F.col("lang").eqNullSafe(F.col("level_lang")) & F.col("source").eqNullSafe(F.col("level_source"))
        joined = rows.join(broadcast_if_small(levels, MAX_BROADCAST_GROUPS), same, "left")
        return joined.withColumn("cell", _cell(F.col("lang"), F.col("source"), F.coalesce("level", F.lit(0))))

    def _core_sums(self, placed: DataFrame, models: DataFrame) -> DataFrame:
        """Sums over the CORE_SHARE of each group that lies closest to each of its present centres."""
        models = broadcast_if_small(models.select("cell", "start", "model"), MAX_BROADCAST_GROUPS)
        distance = _distance(F.col("v"), F.col("model"))
        # Steps of one percent, so that the exact quantile keeps a bounded table of counts.
        step = F.least(F.floor(100 * F.log(1 + distance)), F.lit(2000)).cast("int")
        measured = placed.join(models, "cell").select("cell", "start", "v", step.alias("step"))
        limits = measured.groupBy("cell", "start").agg(F.ceil(F.percentile("step", F.lit(CORE_SHARE))).alias("limit"))
        limits = broadcast_if_small(materialize(limits), MAX_BROADCAST_GROUPS)
        return _sums(measured.join(limits, ["cell", "start"]).where("step <= limit"))

    def judge(self, rows: DataFrame) -> DataFrame:
        """Add base_failed and kept to rows that have lang, source and stats."""
        joined = self._with_cell(rows).join(broadcast_if_small(self.models, MAX_BROADCAST_GROUPS), "cell", "left")
        stats = F.col("stats")
        near = F.coalesce(_distance(_vector(stats), F.col("model")) <= MAX_DISTANCE, F.lit(True))
        return joined.select(
            *rows.columns, base_failed(stats).alias("base_failed"), (~base_failed(stats) & near).alias("kept")
        )


def quality_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its statistics, whether the plain rules reject it, and the verdict.

    `docs` has id_col, text, lang and source. A null or empty text has no words
    and is rejected. Null languages and sources form groups of their own.
    Documents of a group without an estimate are judged by the plain rules.
    """
    rows = docs.select(F.col(id_col).alias("id"), "lang", "source", _measured(F.col("text")))
    stored = stage(rows, "text-statistics")
    return QualityModel(stored).judge(stored).select(F.col("id").alias(id_col), "stats.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with the columns of `docs`.

    The estimates are fitted on all documents first. The texts are then read
    a second time, which is cheaper than shuffling them.
    """
    row = free_name(docs, "document")
    measured = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row),
        "lang",
        "source",
        _measured(F.col("text")),
    )
    model = QualityModel(stage(measured.select("lang", "source", "stats"), "text-statistics"))
    return model.judge(measured).where("kept").select(f"{row}.*")
