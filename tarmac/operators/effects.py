"""How much lateness a carrier and its airports each add, by penalised least squares."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.flights import valid_months
from tarmac.operators.upserts import current_flights
from tarmac.session import checkpoint_root

KINDS = ("carrier", "origin", "dest")


def carrier_and_airport_effects(typed: DataFrame, penalty: float = 10.0, late_at: int = 5,
                                solver: str = "auto") -> DataFrame:
    """``kind, code, flights, effect``: the percentage points that each carrier and airport adds.

    A flight counts 100 if it arrives ``late_at`` minutes late or more, else 0.
    That is estimated as a base plus the effects of its carrier, origin and
    destination, which minimise the squared errors plus ``penalty`` times the
    square of every effect.  The penalty holds codes with few flights near 0.
    A table without flights gives no rows.

    Flights are first reduced to one weighted row per carrier and route.  The
    penalty enters as one more row per code: that code alone, with lateness 0.
    Plain weighted regression then has a single solution.  Only the codes
    and their effects reach Spark's driver.
    """
    spark = typed.sparkSession
    checkpoint_root(spark)
    late = F.when(F.col("arr_delay") >= late_at, 100.0).otherwise(0.0)
    routes = valid_months(current_flights(typed, ("dest", "arr_delay"))).groupBy(*KINDS).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(late).alias("lateness")).checkpoint()
    terms = [F.concat(F.lit(f"{kind}:"), kind) for kind in KINDS]
    codes = routes.select("flights", F.explode(F.array(*terms)).alias("term")).groupBy("term").agg(
        F.sum("flights").alias("flights")).checkpoint()
    known = codes.count()
    if not known:
        return spark.createDataFrame([], "kind string, code string, flights bigint, effect double")
    rows = routes.select(F.array(F.lit("base"), *terms).alias("terms"), "lateness", F.col("flights").cast("double").alias("weight")).unionByName(
        codes.select(F.array("term").alias("terms"), F.lit(0.0).alias("lateness"), F.lit(float(penalty)).alias("weight")))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=known + 1).fit(rows)
    model = LinearRegression(labelCol="lateness", weightCol="weight", fitIntercept=False, solver=solver,
                             tol=1e-12, maxIter=1000).fit(vocabulary.transform(rows))
    fitted = spark.createDataFrame(list(zip(vocabulary.vocabulary, model.coefficients.toArray().tolist())), "term string, fitted double")
    kind = F.substring_index("term", ":", 1)
    # The effects of a kind sum to 0 at the minimum; centring removes what the solver leaves.
    centred = F.col("fitted") - F.avg("fitted").over(Window.partitionBy("kind"))
    return codes.join(fitted, "term").withColumn("kind", kind).select(
        "kind", F.expr("substr(term, length(kind) + 2)").alias("code"), "flights", centred.alias("effect"))
