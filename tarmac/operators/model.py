"""Late-arrival model: logistic regression on schedule, carrier and airports.

The label is an arrival delay of 5 minutes or more, over flights that were
neither cancelled nor diverted and whose arrival delay is a real integer.
Rows are split into training and held-out sets by a hash of the flight they
record, so repeated deliveries of a flight fall on one side and the split is
stable across runs and partitionings.  Fitting is Spark ML's
distributed logistic regression; only the category vocabularies (carriers,
airports, day codes) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flag, int_or, strict_int

CATEGORIES = ("carrier", "origin", "dest", "day_of_week")
NUMBERS = ("month", "dep_hour", "sched_elapsed", "distance")


def model_rows(records: DataFrame, late_at: int = 5, test_share: int = 5) -> DataFrame:
    """Feature rows: categories, numbers, ``label`` and ``held_out`` (1 in ``test_share``)."""
    delay = strict_int("arr_delay")
    sched = strict_int("sched_dep_time")
    usable = delay.isNotNull() & ~flag("cancelled") & ~flag("diverted") & \
        strict_int("month").between(1, 12)
    flight = F.xxhash64("year", "month", "day", "carrier", "flight_num", "origin")
    return records.filter(usable).select(
        "src_file", "byte_offset", *CATEGORIES, flight.alias("flight"),
        strict_int("month").cast("double").alias("month"),
        F.coalesce(F.floor(sched / 100), F.lit(-1)).cast("double").alias("dep_hour"),
        int_or("sched_elapsed").cast("double").alias("sched_elapsed"),
        int_or("distance").cast("double").alias("distance"),
        (delay >= late_at).cast("double").alias("label"),
        (F.pmod(flight, F.lit(test_share)) == 0).alias("held_out"),
    )


def _log_loss(scored: DataFrame) -> float:
    p = F.least(F.greatest(F.col("_p")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.withColumn("_p", vector_to_array("probability")).agg(F.avg(loss)).first()[0]


def late_arrival_model(records: DataFrame, late_at: int = 5,
                       regs: tuple[float, ...] = (0.01, 0.1, 1.0),
                       iterations: int = 50, max_rows: int = 5_000_000) -> DataFrame:
    """Fit on the training rows and score the held-out rows.

    The regularisation strength is chosen among ``regs`` by log-loss on a
    hashed validation slice of the training rows, then the model is refit
    on all training rows, of which a sample of about ``max_rows`` is used
    when there are more.  Returns ``src_file, byte_offset, carrier,
    origin, dest, label, prob_late, predicted`` for every held-out flight.
    """
    rows = model_rows(records, late_at)
    # One indexer learns the four vocabularies in a single pass over the rows.
    indexers = [StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}_ix" for c in CATEGORIES],
                              handleInvalid="keep")]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + list(NUMBERS),
                                outputCol="features")
    train = rows.filter(~F.col("held_out"))
    used = min(1.0, max_rows / max(1, train.count()))
    train = train.filter(F.pmod(F.xxhash64(F.lit("sample"), "flight"), F.lit(1_000_000)) < used * 1_000_000)
    fitted = []
    staged = train
    for stage in indexers + [encoder]:
        fitted_stage = stage.fit(staged)
        staged = fitted_stage.transform(staged)
        fitted.append(fitted_stage)
    staged = assembler.transform(staged).cache()

    def classifier(reg: float) -> LogisticRegression:
        return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                                  maxIter=iterations, standardization=True)

    slice_ = F.pmod(F.xxhash64(F.lit("validation"), "flight"), F.lit(5)) == 0
    fit_rows, check_rows = staged.filter(~slice_), staged.filter(slice_)
    best = min(regs, key=lambda reg: _log_loss(classifier(reg).fit(fit_rows).transform(check_rows)))
    final = classifier(best).fit(staged)
    staged.unpersist()

    test = rows.filter(F.col("held_out"))
    for fitted_stage in fitted:
        test = fitted_stage.transform(test)
    scored = final.transform(assembler.transform(test))
    scored = scored.withColumn("_p", vector_to_array("probability"))
    return scored.select(
        "src_file", "byte_offset", "carrier", "origin", "dest",
        F.col("label").cast("int").alias("label"),
        F.col("_p")[1].alias("prob_late"),
        F.col("prediction").cast("int").alias("predicted"),
    )
