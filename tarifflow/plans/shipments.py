"""Duty on shipped lines: each part's tariff code is matched against a built
schedule by longest prefix (a 10-digit line wins over its 6-digit
subheading), and the owed duty is compared with what was paid.

Shipped lines are pre-aggregated per part before any join, so the large
line table is shuffled only as partial aggregates (a hot part is combined
map-side), and the joins run on part-sized tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.sources import tables


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def part_codes(part: DataFrame) -> DataFrame:
    """A 10-digit tariff code per part, derived from the part key: five
    two-digit numbers g%97+1, (g div 97)%99+1, (g%9+1)*10, ((k%4) div 2)*10,
    (k%2)*90 with k the part key and g = k div 4."""
    k = F.col("p_partkey")
    g = F.floor(k / 4)
    code = F.concat(_two(g % 97 + 1), _two(F.floor(g / 97) % 99 + 1), _two((g % 9 + 1) * 10),
                    _two(F.floor((k % 4) / 2) * 10), _two((k % 2) * 90))
    return part.select("p_partkey", "p_size", code.alias("code"), g.alias("g"))


def build_schedule(part: DataFrame) -> DataFrame:
    """Schedule lines built from parts: one 6-digit line per subheading with
    rate (g%3)*5 percent, and 10-digit lines at rate p_size%20 percent for
    parts whose key is a multiple of 5. Columns: line, digits, rate."""
    codes = part_codes(part)
    six = (codes.groupBy(F.substring("code", 1, 6).alias("line"))
                .agg(F.min((F.col("g") % 3) * 5).cast("double").alias("rate"))
                .withColumn("digits", F.lit(6)))
    ten = (codes.filter(F.col("p_partkey") % 5 == 0)
                .groupBy(F.col("code").alias("line"))
                .agg(F.min(F.col("p_size") % 20).cast("double").alias("rate"))
                .withColumn("digits", F.lit(10)))
    return six.unionByName(ten)


def part_rates(part: DataFrame) -> DataFrame:
    """Each part's code and the rate of its longest matching schedule line."""
    codes = part_codes(part)
    sched = build_schedule(part)
    ten = sched.filter("digits = 10").select(F.col("line").alias("code"), F.col("rate").alias("r10"))
    six = sched.filter("digits = 6").select(F.col("line").alias("sub"), F.col("rate").alias("r6"))
    j = (codes.withColumn("sub", F.substring("code", 1, 6))
              .join(ten, "code", "left").join(six, "sub", "left"))
    return j.select("p_partkey", "code", "sub", F.coalesce("r10", "r6").alias("rate"))


def price_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipped lines, value and owed duty per 6-digit subheading."""
    li = tables.read_table(spark, root, "lineitem")
    per_part = (li.groupBy("l_partkey")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").alias("value")))
    rates = part_rates(tables.read_table(spark, root, "part"))
    j = per_part.join(rates, per_part.l_partkey == rates.p_partkey, "inner")
    return (j.groupBy(F.col("sub").alias("subheading"))
             .agg(F.sum("lines").cast("long").alias("lines"), F.sum("value").alias("value"),
                  F.sum(F.col("value") * F.col("rate") / 100).alias("duty")))


def reclaim_claims(spark: SparkSession, root: str) -> DataFrame:
    """Shipped lines on which more duty was paid than owed, with their ship date."""
    li = tables.read_table(spark, root, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice", "l_tax", "l_shipdate")
    rates = part_rates(tables.read_table(spark, root, "part")).select(
        F.col("p_partkey").alias("l_partkey"), F.col("code").alias("hs_code"), F.col("rate").alias("rate_owed"))
    j = li.join(rates, "l_partkey", "inner")
    paid = F.col("l_extendedprice") * F.col("l_tax")
    owed = F.col("l_extendedprice") * F.col("rate_owed") / 100
    return (j.select("l_orderkey", "l_linenumber", "l_partkey", "hs_code",
                     (F.col("l_tax") * 100).alias("rate_paid"), "rate_owed",
                     paid.alias("paid"), owed.alias("owed"), (paid - owed).alias("reclaim"), "l_shipdate")
             .filter(F.col("reclaim") > 1e-9))


def duty_reclaim_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Shipped lines whose paid duty (the line's tax rate) exceeds the duty
    owed at the schedule rate of its part's code, with the amount to reclaim."""
    return reclaim_claims(spark, root).drop("l_shipdate")


def client_reclaim_statement(spark: SparkSession, root: str) -> DataFrame:
    """What each client can claim back per shipping year, and on how many orders.

    Claims are summed per order and year first, so that the joins carry a row
    per order and counting them counts orders. Claims whose order or client is unknown are reported under null.
    """
    sums = lambda kind: [kind("lines").cast("long").alias("lines"), *[kind(c).alias(c) for c in ("paid", "owed", "reclaim")]]
    claims = tables.deal(reclaim_claims(spark, root), tables.read_table(spark, root, "lineitem").count(), "l_orderkey")
    per_order = (claims.withColumns({"year": F.year("l_shipdate"), "lines": F.lit(1)})
                 .groupBy("l_orderkey", "year").agg(*sums(F.sum)))
    orders = tables.read_table(spark, root, "orders").groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(F.min("o_custkey").alias("client"))
    clients = tables.read_table(spark, root, "customer").groupBy(F.col("c_custkey").alias("client")).agg(F.min("c_name").alias("name"))
    per_client = (per_order.join(orders, "l_orderkey", "left").groupBy("client", "year")
                  .agg(F.count("l_orderkey").alias("orders"), *sums(F.sum)))
    return per_client.join(clients, "client", "left").select("client", "year", "name", "orders", "lines", "paid", "owed", "reclaim")


PRICE_SHIPMENTS_SQL = """
WITH p AS (
  SELECT p_partkey AS k, p_partkey // 4 AS g, p_size,
    lpad(CAST((p_partkey // 4) % 97 + 1 AS VARCHAR), 2, '0') ||
    lpad(CAST(((p_partkey // 4) // 97) % 99 + 1 AS VARCHAR), 2, '0') ||
    lpad(CAST(((p_partkey // 4) % 9 + 1) * 10 AS VARCHAR), 2, '0') ||
    lpad(CAST(((p_partkey % 4) // 2) * 10 AS VARCHAR), 2, '0') ||
    lpad(CAST((p_partkey % 2) * 90 AS VARCHAR), 2, '0') AS code
  FROM part),
six AS (SELECT substr(code, 1, 6) AS sub, min((g % 3) * 5) AS r6 FROM p GROUP BY 1),
ten AS (SELECT code, min(p_size % 20) AS r10 FROM p WHERE k % 5 = 0 GROUP BY 1),
r AS (SELECT p.k, substr(p.code, 1, 6) AS sub, coalesce(ten.r10, six.r6) AS rate
      FROM p LEFT JOIN ten USING (code) LEFT JOIN six ON six.sub = substr(p.code, 1, 6))
SELECT r.sub AS subheading, count(*) AS lines, sum(l_extendedprice) AS value,
       sum(l_extendedprice * r.rate / 100) AS duty
FROM lineitem JOIN r ON r.k = lineitem.l_partkey
GROUP BY r.sub
"""

CLIENT_RECLAIM_STATEMENT_SQL = """
WITH p AS (
  SELECT p_partkey AS k, p_partkey // 4 AS g, p_size,
    lpad(CAST((p_partkey // 4) % 97 + 1 AS VARCHAR), 2, '0') ||
    lpad(CAST(((p_partkey // 4) // 97) % 99 + 1 AS VARCHAR), 2, '0') ||
    lpad(CAST(((p_partkey // 4) % 9 + 1) * 10 AS VARCHAR), 2, '0') ||
    lpad(CAST(((p_partkey % 4) // 2) * 10 AS VARCHAR), 2, '0') ||
    lpad(CAST((p_partkey % 2) * 90 AS VARCHAR), 2, '0') AS code
  FROM part),
six AS (SELECT substr(code, 1, 6) AS sub, min((g % 3) * 5) AS r6 FROM p GROUP BY 1),
ten AS (SELECT code, min(p_size % 20) AS r10 FROM p WHERE k % 5 = 0 GROUP BY 1),
r AS (SELECT p.k, coalesce(ten.r10, six.r6) AS rate
      FROM p LEFT JOIN ten USING (code) LEFT JOIN six ON six.sub = substr(p.code, 1, 6)),
c AS (SELECT l_orderkey, year(l_shipdate) AS year, l_extendedprice * l_tax AS paid,
             l_extendedprice * r.rate / 100 AS owed
      FROM lineitem JOIN r ON r.k = l_partkey)
SELECT o_custkey AS client, year::INTEGER AS year, c_name AS name, count(DISTINCT l_orderkey) AS orders,
       count(*) AS lines, sum(paid) AS paid, sum(owed) AS owed, sum(paid - owed) AS reclaim
FROM c LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
WHERE paid - owed > 1e-9 GROUP BY ALL
"""
