"""Document quality rules: fixed limits and robust multivariate outliers.

Statistics of each text are computed with Spark expressions. Fixed limits reject very short and
very repetitive texts. The others form a vector of transformed statistics, and for every language
and source a minimum-covariance-determinant estimate describes the bulk of the vectors: starting
from medians, the closest three quarters of the rows give a mean and covariance, whose Mahalanobis
distances choose the rows of the next step. Texts far outside are rejected. A source with few texts
is judged by the estimate of its language, and a language with few texts by that of the corpus.

Everything is DataFrame expressions. Groups are only ever aggregated, so one source may hold any
share of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, stored

BLANKS = " \t\n\x0b\f\r"
WINDOW_WORDS = 8
GROUP = ("lang", "source")
#: Transformed statistics and, for each, the smallest spread that counts as normal. Most clean
#: texts have no symbols or repeats at all, so their spread alone would condemn any single one.
FEATURES = {"f_words": 0.5, "f_word_length": 0.05, "f_symbols": 0.1, "f_lines": 0.1, "f_repeats": 0.1}
#: Share of a group's rows that an estimate rests on.
SUBSET = 0.75
STEPS = 3
#: A smaller group has no estimate of its own, but is judged by that of a wider one.
MIN_GROUP_ROWS = 100
#: Median of the chi-squared distribution with one degree of freedom per feature.
MEDIAN_DISTANCE = 4.351
#: Least factor by which an estimate is scaled; where most texts are equal, their median distance is 0.
LEAST_SCALE = 0.15
MAX_DISTANCE = 150.0


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text.

    Returns doc_id, lang and source (null as empty), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed. A null text has no words. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    rows = documents.select(
        "doc_id",
        *(F.coalesce(c, F.lit("")).alias(c) for c in GROUP),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
        .alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
    )
    positions = F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS)
    rows = rows.select(
        "doc_id",
        *GROUP,
        "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(
            F.size("words") > WINDOW_WORDS,
            F.transform(
                positions, lambda i: F.xxhash64(*(F.col("words")[i + k] for k in range(WINDOW_WORDS)))
            ),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("windows"),
    )
    return _with_repeats(rows).withColumn(
        "base_failed",
        (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    )


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Replaces `windows` by n_repeat_words: words inside windows that occur more than once."""
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    kept = [c for c in rows.columns if c != "windows"]
    rows = rows.select(*kept, F.when(repeats, ordered).alias("ordered"))
    at = F.col("ordered")
    twice = F.transform(
        "ordered",
        lambda w, k: F.when(
            (w["x"] == F.get(at, k - 1)["x"]) | (w["x"] == F.get(at, k + 1)["x"]), w["i"]
        ),
    )
    rows = rows.select(*kept, F.sort_array(F.array_compact(twice)).alias("starts"))
    after = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.lit(1 << 30)))
    covered = F.zip_with("starts", after, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(0), lambda n, x: n + x)
    return rows.select(*kept, F.coalesce(total, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _features(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return stats.withColumns(
        {
            "f_words": F.log1p("n_words"),
            "f_word_length": F.log1p(F.col("word_chars") / words),
            "f_symbols": F.sqrt(F.col("n_symbols") / words),
            "f_lines": F.sqrt(F.col("n_dup_lines") / words),
            "f_repeats": F.sqrt(F.col("n_repeat_words") / words),
        }
    )


def _squared(x: Column) -> Column:
    return x * x


def _median(x: Column) -> Column:
    return F.percentile_approx(x, 0.5, 1000)


def _deviation(feature: str) -> Column:
    return F.abs(F.col(feature) - F.col(f"m_{feature}"))


def _cells(sound: DataFrame) -> DataFrame:
    """For each language and source, the cell that judges its texts and the cells they are part of.

    A cell is the rows of one estimate: a source of a language, a language or the corpus. Returns
    lang, source, cell and member_of.
    """
    sizes = stored(sound.groupBy(*GROUP).agg(F.count("*").alias("n")), "group-sizes")
    languages = stored(
        sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("least")), "language-sizes"
    )
    source = F.struct(F.lit(0).alias("level"), "lang", "source")
    language = F.struct(F.lit(1).alias("level"), "lang", F.lit("").alias("source"))
    corpus = F.struct(F.lit(2).alias("level"), F.lit("").alias("lang"), F.lit("").alias("source"))
    own, wide = F.col("n") >= MIN_GROUP_ROWS, F.col("n_lang") >= MIN_GROUP_ROWS
    # a wider cell holds all its rows, but is only made where some source needs it
    some_small = not languages.where(~wide).isEmpty()
    member_of = F.array(
        F.when(own, source),
        F.when(wide & (F.col("least") < MIN_GROUP_ROWS), language),
        F.when(F.lit(some_small), corpus),
    )
    cells = sizes.join(languages, "lang").select(
        *GROUP,
        F.when(own, source).when(wide, language).otherwise(corpus).alias("cell"),
        F.array_compact(member_of).alias("member_of"),
    )
    return stored(cells, "cells")


def _first_distance(rows: DataFrame) -> DataFrame:
    """Adds `distance` from the medians, in units of the median absolute deviation."""
    # as a table its size is known, so the rows of a large cell need not meet in one task
    middle = stored(rows.groupBy("cell").agg(*(_median(F.col(f)).alias(f"m_{f}") for f in FEATURES)), "middles")
    near = rows.join(middle, "cell")
    spread = near.groupBy("cell").agg(
        *(F.first(f"m_{f}").alias(f"m_{f}") for f in FEATURES),
        *(F.greatest(1.4826 * _median(_deviation(f)), F.lit(x)).alias(f"s_{f}") for f, x in FEATURES.items()),
    )
    spread = stored(spread, "medians")
    terms = [_squared(_deviation(f) / F.col(f"s_{f}")) for f in FEATURES]
    return rows.join(spread, "cell").select(*rows.columns, sum(terms).alias("distance"))


def _estimate(near: DataFrame) -> DataFrame:
    """Mean and covariance of the closest rows of each cell, the latter as L D L'.

    Covariance columns are eliminated one by one, which leaves a unit lower triangle l_i_j and
    the remaining variances d_i.
    """
    names = list(FEATURES)
    cut = stored(near.groupBy("cell").agg(F.percentile_approx("distance", SUBSET, 1000).alias("cut")), "cuts")
    inner = near.join(cut, "cell").where(F.col("distance") <= F.col("cut"))
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    model = inner.groupBy("cell").agg(
        F.count("*").alias("n"),
        *(F.avg(f).alias(f"m_{f}") for f in names),
        *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs),
    )
    model = model.withColumns(
        {f"c_{i}_{i}": F.col(f"c_{i}_{i}") + least**2 for i, least in enumerate(FEATURES.values())}
    )
    for j in range(len(names)):
        model = model.withColumn(f"d_{j}", F.col(f"c_{j}_{j}"))
        below = range(j + 1, len(names))
        model = model.withColumns({f"l_{i}_{j}": F.col(f"c_{i}_{j}") / F.col(f"d_{j}") for i in below})
        model = model.withColumns(
            {
                f"c_{i}_{k}": F.col(f"c_{i}_{k}") - F.col(f"l_{i}_{j}") * F.col(f"c_{k}_{j}")
                for i in below
                for k in range(j + 1, i + 1)
            }
        )
    return stored(model.select("cell", *(c for c in model.columns if c[:2] in ("m_", "d_", "l_"))), "estimate")


def _distance(rows: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the squared Mahalanobis distance to the cell's estimate."""
    joined = rows.join(model, "cell", how)
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{name}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"r_{j}")
        joined = joined.withColumn(f"r_{i}", rest)
    terms = [_squared(F.col(f"r_{i}")) / F.col(f"d_{i}") for i in range(len(FEATURES))]
    return joined.select(*rows.columns, sum(terms).alias("distance"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of each document.

    Returns the columns of `text_statistics`, `distance` (squared, scaled so that the median of
    the rows of an estimate is that of a normal population; null where base_failed) and `kept`. Repeated rows are judged one by one.
    """
    stats = stored(text_statistics(documents), "text-statistics")
    sound = _features(stats.where(~F.col("base_failed")))
    cells = _cells(sound)
    rows = sound.join(cells, [*GROUP]).select(F.explode("member_of").alias("cell"), *FEATURES)
    near = _first_distance(rows)
    for step in range(STEPS):
        model = _estimate(near)
        if step < STEPS - 1:
            near = _distance(rows, model)
    scale = _distance(rows, model).groupBy("cell").agg(_median(F.col("distance")).alias("middle"))
    factor = F.greatest(F.col("middle") / MEDIAN_DISTANCE, F.lit(LEAST_SCALE))
    model = model.join(scale, "cell").withColumns({f"d_{i}": F.col(f"d_{i}") * factor for i in range(len(FEATURES))})
    judged = _features(stats).join(cells.drop("member_of"), [*GROUP], "left")
    scored = _distance(judged, stored(model.drop("middle"), "scaled-estimate"), "left")
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    return scored.select(
        *stats.columns,
        distance.alias("distance"),
        (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return judge_quality(documents_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )
