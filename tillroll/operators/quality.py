"""Data quality rules, scores and issue lists.

Every rule counts violating rows and expects 0.  Row rules on one table are
evaluated together in one aggregate per table, so each table is scanned once
per suite.  A NULL never violates a range or format rule: each rule counts
only rows where its predicate is true.

Rules on customer and product ids share one scan of the orders
(:func:`references`), which is reduced to one row per id before it is shuffled,
so a customer holding a large share of the orders does not make one partition huge.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import as_of_literal, is_delivered, r2, ratio_pct, when_chain

@dataclass(frozen=True)
class Tables:
    """The three base tables a rule suite reads (as stored, repeats included)."""
    customers: DataFrame | None
    products: DataFrame | None
    orders: DataFrame | None
    customer_summary: DataFrame | None = None


@dataclass(frozen=True)
class Rule:
    rule_id: int
    check_name: str
    dimension: str
    table: str                      # 'customers', 'products', 'orders', 'references' or 'cross'
    count: Callable[[Tables], Column] | Callable[[Tables], DataFrame]
    severity: str = "ERROR"
    needs: tuple[str, ...] = ()     # columns behind 'references', such as 'orders.customer_id'


def count_where(predicate: Column) -> Column:
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def surplus_rows(col: str) -> Column:
    """Rows minus distinct non-NULL values: a value on three rows adds 2 and
    each NULL adds 1."""
    return F.count(F.lit(1)) - F.countDistinct(col)


def email_malformed(email: Column) -> Column:
    """No '@' followed somewhere later by a '.'."""
    return ~email.like("%@%.%")


#: Columns of the orders that name a row of another table.
REFERENCES = {"customer_id": "customers", "product_id": "products"}


def references(tables: Tables) -> DataFrame:
    """One row per customer or product id that occurs in the orders or in its own table.

    ``key`` names the id's column, ``orders`` counts the orders with this ``id``, ``delivered`` says whether
    one of them is, and ``known`` whether the id's own table has it.  NULL counts as one more
    id.  What is missing from ``tables`` is left out.
    """
    orders = tables.orders
    delivered = is_delivered() if "order_status" in orders.columns else F.lit(False)
    named = orders.select(delivered.alias("delivered"), F.inline(F.array(*[
        F.struct(F.lit(key).alias("key"), F.col(key).cast("bigint").alias("id"))
        for key in REFERENCES if key in orders.columns])))
    rows = named.select("key", "id", F.lit(1).alias("orders"), "delivered", F.lit(False).alias("known"))
    for key, parent in REFERENCES.items():
        table = getattr(tables, parent)
        if table is not None and key in table.columns:
            rows = rows.union(table.select(F.lit(key), F.col(key).cast("bigint"), F.lit(0), F.lit(False), F.lit(True)))
    return rows.groupBy("key", "id").agg(F.sum("orders").alias("orders"), F.bool_or("delivered").alias("delivered"),
                                         F.bool_or("known").alias("known"))


def orphans(key: str) -> Column:
    """Over :func:`references`: orders whose ``key`` is NULL or matches no row of its own table."""
    lost = (F.col("key") == key) & (F.col("id").isNull() | ~F.col("known"))
    return F.coalesce(F.sum(F.when(lost, F.col("orders"))), F.lit(0)).cast("bigint")


def buyer_gap(customer_summary: DataFrame | None = None) -> Column:
    """Over :func:`references`: |distinct Delivered buyers - customer summary rows|.

    With a stored ``customer_summary`` its rows are counted.  Otherwise the
    summary's size is the number of customer ids, a NULL one included.
    """
    customer = F.col("key") == "customer_id"
    buyers = count_where(customer & F.col("id").isNotNull() & F.col("delivered"))
    rows = (customer_summary.agg(F.count(F.lit(1))).scalar() if customer_summary is not None
            else count_where(customer & F.col("known")))
    return F.abs(buyers - rows)


def price_mismatches(orders: DataFrame, products: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row, ``mismatches``: (order, product) pairs on product_id whose total
    differs from quantity x list price by more than ``tolerance`` of it.

    Product rows are first reduced to (product_id, price, copies), so repeated
    catalogue rows cost one join row each and still count once per copy.
    """
    prices = (products.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
              .groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_copies")))
    expected = F.col("quantity") * F.col("price")
    off = F.abs(F.col("total_amount") - expected) > expected * F.lit(tolerance).cast("decimal(3,2)")
    return (orders.select("product_id", "quantity", "total_amount")
            .filter(F.col("product_id").isNotNull())
            .join(prices, "product_id", "inner")
            .agg(F.coalesce(F.sum(F.when(off, F.col("_copies"))), F.lit(0)).cast("bigint").alias("mismatches")))


def rule_suite(as_of: datetime | None = None) -> list[Rule]:
    """The twenty rules: completeness 1-6, validity 7-12, consistency 13-16,
    uniqueness 17-20."""
    now = as_of_literal(as_of)
    c = F.col
    return [
        Rule(1, "customers.email is not NULL", "completeness", "customers", lambda t: count_where(c("email").isNull())),
        Rule(2, "customers.customer_id is not NULL", "completeness", "customers",
             lambda t: count_where(c("customer_id").isNull())),
        Rule(3, "products.product_name is not NULL", "completeness", "products",
             lambda t: count_where(c("product_name").isNull())),
        Rule(4, "products.price is not NULL", "completeness", "products", lambda t: count_where(c("price").isNull())),
        Rule(5, "orders.order_id is not NULL", "completeness", "orders", lambda t: count_where(c("order_id").isNull())),
        Rule(6, "orders.total_amount is not NULL", "completeness", "orders",
             lambda t: count_where(c("total_amount").isNull())),
        Rule(7, "customers.age between 18 and 120", "validity", "customers",
             lambda t: count_where((c("age") < 18) | (c("age") > 120))),
        Rule(8, "products.price above 0", "validity", "products", lambda t: count_where(c("price") <= 0)),
        Rule(9, "orders.total_amount above 0", "validity", "orders", lambda t: count_where(c("total_amount") <= 0)),
        Rule(10, "orders.quantity above 0", "validity", "orders", lambda t: count_where(c("quantity") <= 0)),
        Rule(11, "customers.email well formed", "validity", "customers",
             lambda t: count_where(email_malformed(c("email")))),
        Rule(12, "orders.order_date not in the future", "validity", "orders",
             lambda t: count_where(c("order_date") > now)),
        Rule(13, "orders reference a customer", "consistency", "references", lambda t: orphans("customer_id"),
             needs=("orders.customer_id", "customers.customer_id")),
        Rule(14, "orders reference a product", "consistency", "references", lambda t: orphans("product_id"),
             needs=("orders.product_id", "products.product_id")),
        Rule(15, "order totals match list price within 1%", "consistency", "cross",
             lambda t: price_mismatches(t.orders, t.products), "WARNING"),
        Rule(16, "Delivered buyers match customer summary rows", "consistency", "references",
             lambda t: buyer_gap(t.customer_summary), "WARNING",
             needs=("orders.customer_id", "orders.order_status", "customers.customer_id")),
        Rule(17, "customers.customer_id unique", "uniqueness", "customers", lambda t: surplus_rows("customer_id")),
        Rule(18, "products.product_id unique", "uniqueness", "products", lambda t: surplus_rows("product_id")),
        Rule(19, "orders.order_id unique", "uniqueness", "orders", lambda t: surplus_rows("order_id")),
        Rule(20, "customers.email unique", "uniqueness", "customers", lambda t: surplus_rows("email")),
    ]


def _rule_counts(rules: list[Rule], tables: Tables) -> tuple[list[DataFrame], dict[int, str]]:
    """Per-rule counts as (rule_id, actual) rows, and error messages of rules
    that cannot be planned.

    Row rules of one table become one aggregate over that table, exploded into
    one row per rule, and so do the rules on :func:`references`.
    """
    parts: list[DataFrame] = []
    errors: dict[int, str] = {}
    by_table = {"customers": tables.customers, "products": tables.products, "orders": tables.orders}
    grouped: dict[str, list[tuple[Rule, Column]]] = {}
    for rule in rules:
        try:
            for table, column in (need.split(".") for need in rule.needs):
                getattr(tables, table).select(column)       # analysis only, as below
            if rule.table == "references" and "references" not in by_table:
                by_table["references"] = references(tables)
            if rule.table == "cross":
                df = rule.count(tables)
                parts.append(df.select(F.lit(rule.rule_id).alias("rule_id"),
                                       F.col(df.columns[0]).cast("bigint").alias("actual")))
            else:
                expr = rule.count(tables).cast("bigint")
                by_table[rule.table].agg(expr)      # analysis only; nothing runs
                grouped.setdefault(rule.table, []).append((rule, expr))
        except (PySparkException, AttributeError) as err:
            text = str(err).strip()
            errors[rule.rule_id] = text.splitlines()[0] if text else type(err).__name__
    for table, table_rules in grouped.items():
        wide = by_table[table].agg(*[expr.alias(f"r{rule.rule_id}") for rule, expr in table_rules])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(rule.rule_id).alias("rule_id"), F.col(f"r{rule.rule_id}").alias("actual"))
            for rule, _ in table_rules]))))
    return parts, errors


def run_checks(tables: Tables, rules: list[Rule] | None = None, as_of: datetime | None = None,
               timestamp: datetime | None = None) -> DataFrame:
    """One row per rule: severity, PASS/FAIL (or ERROR when a rule cannot run),
    expected 0 and the actual count.

    One broken rule does not affect the others.
    """
    rules = rules if rules is not None else rule_suite(as_of)
    spark = SparkSession.active()
    parts, errors = _rule_counts(rules, tables)
    meta = spark.createDataFrame(
        [(r.rule_id, r.check_name, r.severity, errors.get(r.rule_id)) for r in rules],
        "rule_id int, check_name string, severity string, message string")
    counts = spark.createDataFrame([], "rule_id int, actual bigint")
    for part in parts:
        counts = counts.unionByName(part)
    counts = counts.withColumn("rule_id", F.col("rule_id").cast("int"))
    status = (F.when(F.col("message").isNotNull(), "ERROR")
              .when(F.col("actual") == 0, "PASS").otherwise("FAIL"))
    stamp = F.lit(timestamp).cast(T.TimestampNTZType()) if timestamp else F.localtimestamp()
    return (meta.join(F.broadcast(counts), "rule_id", "left")
            .select("rule_id", "check_name", "severity", status.alias("status"),
                    F.lit(0).cast("bigint").alias("expected"), "actual", "message",
                    stamp.alias("timestamp"))
            .orderBy("rule_id"))


def rule_results(checks: DataFrame, first: int, last: int) -> DataFrame:
    return (checks.filter(F.col("rule_id").between(first, last))
            .select("rule_id", "actual", "status"))


def pass_rate_grade(checks: DataFrame) -> DataFrame:
    """Totals, pass rate and grade over rule results; severity is ignored and
    an ERROR counts as a failure."""
    summary = checks.agg(F.count(F.lit(1)).alias("total_checks"),
                         F.count_if(F.col("status") == "PASS").alias("passed"))
    rate = F.coalesce(r2(ratio_pct(F.col("passed").cast("decimal(20,0)"), F.col("total_checks")),
                         T.DecimalType(10, 2)), F.lit(0).cast(T.DecimalType(10, 2)))
    return (summary.select("total_checks", "passed",
                           (F.col("total_checks") - F.col("passed")).alias("failed"),
                           rate.alias("pass_rate"))
            .withColumn("grade", when_chain([
                (F.col("pass_rate") == 100, "A+ (Excellent)"),
                (F.col("pass_rate") >= 95, "A (Very Good)"),
                (F.col("pass_rate") >= 90, "B (Good)"),
                (F.col("pass_rate") >= 80, "C (Acceptable)")], "F (Needs Attention)")))


def dimension_scores(checks: DataFrame) -> DataFrame:
    """Per dimension, violations and a score; an overall row averages the four
    scores and grades the mean.  Uniqueness is not checked and scores 100."""
    rid = F.col("rule_id")

    def violations(first: int, last: int) -> Column:
        return F.sum(F.when(rid.between(first, last), F.col("actual")))

    sums = checks.agg(violations(1, 6).alias("completeness"), violations(7, 12).alias("validity"),
                      violations(13, 15).alias("consistency"))
    score_type = T.DecimalType(6, 2)

    def score(col: str, penalty: int) -> Column:
        return F.when(F.coalesce(F.col(col), F.lit(0)) == 0, 100).otherwise(penalty).cast(score_type)

    scored = sums.select(
        *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d) for d in ("completeness", "validity", "consistency")],
        score("completeness", 95).alias("s_completeness"),
        score("validity", 95).alias("s_validity"),
        score("consistency", 99).alias("s_consistency"),
        F.lit(100).cast(score_type).alias("s_uniqueness"))
    overall = ((F.col("s_completeness") + F.col("s_validity") + F.col("s_consistency") + F.col("s_uniqueness"))
               / 4).cast(score_type)
    grade = when_chain([(overall >= 99, "A+ (Excellent)"), (overall >= 95, "A (Very Good)"),
                        (overall >= 90, "B (Good)"), (overall >= 80, "C (Acceptable)")], "F (Needs Attention)")
    none = F.lit(None).cast("string")

    def row(name: str, violations: Column, score_col: Column, grade_col: Column) -> Column:
        return F.struct(F.lit(name).alias("dimension"), violations.cast("bigint").alias("violations"),
                        score_col.alias("score"), grade_col.alias("grade"))

    return scored.select(F.inline(F.array(
        row("completeness", F.col("completeness"), F.col("s_completeness"), none),
        row("validity", F.col("validity"), F.col("s_validity"), none),
        row("consistency", F.col("consistency"), F.col("s_consistency"), none),
        row("uniqueness", F.lit(None), F.col("s_uniqueness"), none),
        row("overall", F.col("completeness") + F.col("validity") + F.col("consistency"), overall, grade))))


GATE_GROUPS = {
    "required_fields": "NULL in a required field",
    "data_types": "value out of range",
    "foreign_keys": "order without a customer or product",
    "uniqueness": "repeated key or email",
}


def validation_gate(tables: Tables) -> DataFrame:
    """Fifteen rules in four groups; a group passes with no violation and the
    run passes when every group does."""
    c = F.col
    cust = tables.customers.agg(
        (count_where(c("email").isNull()) + count_where(c("customer_id").isNull())).alias("req"),
        count_where((c("age") < 18) | (c("age") > 120)).alias("types"),
        (surplus_rows("customer_id") + surplus_rows("email")).alias("uniq"))
    prod = tables.products.agg(
        (count_where(c("product_id").isNull()) + count_where(c("price").isNull())).alias("req"),
        count_where(c("price") <= 0).alias("types"),
        surplus_rows("product_id").alias("uniq"))
    orde = tables.orders.agg(
        (count_where(c("order_id").isNull()) + count_where(c("total_amount").isNull())).alias("req"),
        count_where(c("total_amount") <= 0).alias("types"),
        surplus_rows("order_id").alias("uniq"))
    lost = references(tables).agg(orphans("customer_id").alias("fk_c"), orphans("product_id").alias("fk_p"))
    parts = [cust.select([F.col(x).alias(f"c_{x}") for x in cust.columns]),
             prod.select([F.col(x).alias(f"p_{x}") for x in prod.columns]),
             orde.select([F.col(x).alias(f"o_{x}") for x in orde.columns]), lost]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(F.broadcast(p))
    sums = wide.select(
        (c("c_req") + c("p_req") + c("o_req")).cast("bigint").alias("required_fields"),
        (c("c_types") + c("p_types") + c("o_types")).cast("bigint").alias("data_types"),
        (c("fk_c") + c("fk_p")).cast("bigint").alias("foreign_keys"),
        (c("c_uniq") + c("p_uniq") + c("o_uniq")).cast("bigint").alias("uniqueness"))
    all_clean = None
    for name in GATE_GROUPS:
        test = c(name) == 0
        all_clean = test if all_clean is None else all_clean & test
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("group_name"), c(name).alias("violations"),
                 (c(name) == 0).alias("passed"), all_clean.alias("overall_passed"))
        for name in GATE_GROUPS])))


def _with_known(orders: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Orders with ``_no_<key>``: whether the key is missing or matches no parent."""
    known = parents.select(F.col(key).alias("_known")).where(F.col(key).isNotNull()).distinct()
    return orders.join(known, F.col(key) == F.col("_known"), "left").withColumn(
        f"_no_{key}", F.col("_known").isNull()).drop("_known")


def quality_trend(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    """Day by day, the share of rows of each table that break no row rule.

    The rules are those of :func:`rule_suite` that a single row can break: completeness, validity and, for orders,
    a missing customer or product.  Days follow ``created_at``; ``week_score`` takes in the six
    days before, and ``score_change`` compares with the table's preceding day that has rows.
    """
    c = F.col
    faults = {
        "customers": (tables.customers, c("email").isNull() | c("customer_id").isNull() | (c("age") < 18)
                      | (c("age") > 120) | email_malformed(c("email"))),
        "products": (tables.products, c("product_name").isNull() | c("price").isNull() | (c("price") <= 0)),
        "orders": (_with_known(_with_known(tables.orders, tables.customers, "customer_id"), tables.products, "product_id"),
                   c("order_id").isNull() | c("total_amount").isNull() | (c("total_amount") <= 0) | (c("quantity") <= 0)
                   | (c("order_date") > as_of_literal(as_of)) | c("_no_customer_id") | c("_no_product_id")),
    }
    days = reduce(DataFrame.unionByName, [
        df.groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("row_count"), count_where(faulty).alias("faulty_rows"))
        .select(F.lit(name).alias("table_name"), "*") for name, (df, faulty) in faults.items()])

    def score(faulty: Column, rows: Column) -> Column:
        return r2(ratio_pct((rows - faulty).cast("decimal(20,0)"), rows), T.DecimalType(5, 2))

    by_day = Window.partitionBy("table_name").orderBy("day")       # one row per day
    week = Window.partitionBy("table_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    scored = days.select("*", score(c("faulty_rows"), c("row_count")).alias("score"),
                         score(F.sum("faulty_rows").over(week), F.sum("row_count").over(week)).alias("week_score"))
    return scored.withColumn("score_change", (c("score") - F.lag("score").over(by_day)).cast("decimal(5,2)"))


# --- issue lists behind the quality report -------------------------------------------------

NULL_WATCH = {"customers": ("email", "first_name", "last_name"),
              "products": ("product_name", "price"),
              "orders": ("customer_id", "total_amount")}
KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}

# What is counted: issue type, table and column, with the test of a faulty row.
Faults = dict[tuple[str, str, str], Column]


def _null_faults() -> Faults:
    return {("Null Values", table, col): F.col(col).isNull() for table, cols in NULL_WATCH.items() for col in cols}


def _value_faults(as_of: datetime | None) -> Faults:
    return {("Negative Order Amounts", "orders", "total_amount"): F.col("total_amount") < 0,
            ("Invalid Product Prices", "products", "price"): F.col("price") <= 0,
            ("Zero/Negative Quantities", "orders", "quantity"): F.col("quantity") <= 0,
            ("Future Order Dates", "orders", "order_date"): F.col("order_date") > as_of_literal(as_of)}


def _count_faults(tables: Tables, faults: Faults, critical_above: int = 100) -> DataFrame:
    """One row per fault, also where none is found, with the table's size; each table is scanned once."""
    parts = []
    for table in dict.fromkeys(table for _, table, _ in faults):
        own = [(issue, column, test) for (issue, t, column), test in faults.items() if t == table]
        counts = getattr(tables, table).agg(F.count(F.lit(1)).alias("table_rows"),
                                            *[count_where(test).alias(f"n{i}") for i, (_, _, test) in enumerate(own)])
        parts.append(counts.select("table_rows", F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(issue).alias("issue_type"), F.lit(column).alias("column_name"),
                     F.col(f"n{i}").cast("bigint").alias("count")) for i, (issue, column, _) in enumerate(own)]))))
    few_nulls = (F.col("issue_type") == "Null Values") & (F.col("count") <= critical_above)
    minor = few_nulls | (F.col("issue_type") == "Future Order Dates")
    return reduce(DataFrame.unionByName, parts).withColumn("severity", F.when(minor, "WARNING").otherwise("CRITICAL"))


def null_issues(tables: Tables, critical_above: int = 100) -> DataFrame:
    """One issue per watched column holding NULLs, with count, share, severity
    and the cleaning job that fixes it."""
    return (_count_faults(tables, _null_faults(), critical_above).filter(F.col("count") > 0)
            .select("issue_type", "table_name", "column_name", F.col("count").alias("null_count"),
                    (F.col("count") * 100.0 / F.col("table_rows")).cast("double").alias("percentage"), "severity",
                    F.when(F.col("table_name") == "customers", "fill_nulls").otherwise("review source rows")
                    .alias("fix")))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """One row, ``count``: distinct non-NULL key values on more than one row."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("count")))


def _count_repeated_keys(tables: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        repeated_keys(getattr(tables, table), key).select(
            F.lit("Duplicate Records").alias("issue_type"), F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"), F.col("count").cast("bigint"), F.lit("CRITICAL").alias("severity"))
        for table, key in KEYS.items()])


def duplicate_issues(tables: Tables) -> DataFrame:
    return (_count_repeated_keys(tables).filter(F.col("count") > 0)
            .select("issue_type", "table_name", "column_name", "count",
                    F.lit(0).cast(T.DecimalType(10, 2)).alias("percentage"), "severity"))


def value_issues(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    return (_count_faults(tables, _value_faults(as_of)).filter(F.col("count") > 0)
            .select("issue_type", "count", F.lit(0).cast(T.DecimalType(10, 2)).alias("percentage"), "severity"))


def issue_figures(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    """Every issue looked for, with its count (0 where there is none), severity and table size.

    Each table is scanned twice: once for all its faulty cells, once for its keys alone.
    """
    return _count_faults(tables, _null_faults() | _value_faults(as_of)).unionByName(
        _count_repeated_keys(tables), allowMissingColumns=True)


def issue_counts(tables: Tables, as_of: datetime | None = None) -> dict[tuple[str, str, str], int]:
    """Count of every issue looked for, by issue type, table and column; 0 where there is none."""
    return {(r.issue_type, r.table_name, r.column_name): r["count"] for r in issue_figures(tables, as_of).collect()}


def issue_score(figures: DataFrame, *more: Column) -> DataFrame:
    """100 minus 5 per critical and 2 per warning issue found (issues, not rows).

    ``more`` are further totals to take from the same :func:`issue_figures`.
    """
    found = F.col("count") > 0
    counts = figures.agg(F.count_if(found & (F.col("severity") == "CRITICAL")).alias("critical_issues"),
                         F.count_if(found & (F.col("severity") == "WARNING")).alias("warning_issues"),
                         F.count_if(found).alias("total_issues"), *more)
    score = F.greatest(F.lit(0), F.lit(100) - 5 * F.col("critical_issues") - 2 * F.col("warning_issues")).cast("int")
    return (counts.withColumn("quality_score", score)
            .withColumn("grade", when_chain([(F.col("quality_score") >= 95, "A+ (Excellent)"),
                                             (F.col("quality_score") >= 90, "A (Very Good)"),
                                             (F.col("quality_score") >= 80, "B (Good)")], "C (Needs Attention)")))


def quality_scorecard(tables: Tables, high_value: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The one row behind the quality report."""
    sizes = [F.max(F.when(F.col("table_name") == table, F.col("table_rows"))).alias(table) for table in KEYS]
    repeated = F.count_if((F.col("issue_type") == "Duplicate Records") & (F.col("count") > 0)).alias("_dups")
    score = issue_score(issue_figures(tables, as_of), *sizes, repeated)
    return score.crossJoin(high_value.agg(F.count(F.lit(1)).alias("anomaly_count"))).select(
        "quality_score", "grade", "total_issues", "critical_issues", "anomaly_count",
        "customers", "products", "orders",
        F.lit(100).alias("completeness_score"),
        F.lit(99).alias("consistency_score"),
        F.when(F.col("critical_issues") > 0, 85).otherwise(100).alias("validity_score"),
        F.when(F.col("_dups") > 0, 80).otherwise(100).alias("uniqueness_score"))


def input_preflight(spark: SparkSession, tables: dict[str, DataFrame | None],
                    required_columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """Confirms required tables and columns exist and counts rows and repeated
    customer ids.  ``tables`` maps each required name to its DataFrame or None."""
    missing = sorted([name for name, df in tables.items() if df is None]
                     + [f"{name}.{col}" for name, cols in required_columns.items()
                        if tables.get(name) is not None for col in cols if col not in tables[name].columns])
    names = list(tables)

    def count_of(name: str) -> DataFrame:
        df = tables[name]
        if df is None:
            return spark.range(1).select(F.lit(None).cast("bigint").alias(f"n{names.index(name)}"))
        return df.agg(F.count(F.lit(1)).alias(f"n{names.index(name)}"))

    row = count_of(names[0])
    for name in names[1:]:
        row = row.crossJoin(count_of(name))
    first = tables[names[0]]
    if first is not None and "customer_id" in first.columns:
        dups = first.agg(surplus_rows("customer_id").alias("duplicate_customer_ids"))
    else:
        dups = spark.range(1).select(F.lit(None).cast("bigint").alias("duplicate_customer_ids"))
    miss = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    return (row.crossJoin(dups)
            .select(miss.alias("missing"),
                    F.col("n0").alias("customers"), F.col("n1").alias("products"), F.col("n2").alias("orders"),
                    "duplicate_customer_ids",
                    F.lit("PASS" if not missing else "FAIL").alias("status")))
