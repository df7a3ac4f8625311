"""Mixing of sources to target weights over a tree of domain, language and source.

A token budget is handed down the tree. Siblings share their parent's budget by weight; what a
node cannot use goes to its siblings, and only what they cannot use either is given back to the
level above. A leaf can give each of its documents once per epoch, for ``max_epochs`` epochs at
most. Full epochs take all of its documents; the last one takes the prefix, by tokens, of an
order seeded with the epoch's number.

Everything is DataFrame operations. The prefix is found from sums over slices of the seeded
order, then inside the one slice where the budget ends, so a leaf with a third of all documents
never meets in one task.

Null labels count as empty ones. Documents without tokens cost nothing and follow the order.
Rows that tie in the order are taken together or not at all, and a leaf never exceeds its share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import written
from flightdeck.session import run_dir

LEVELS = ("domain", "lang", "source")
#: Shares of the top level; nodes without a weight weigh their tokens to the power ``DAMPING``.
WEIGHTS = {"note": 0.1, "article": 0.6, "longform": 0.3}
DAMPING = 0.7
#: Leaves up to which the plan is broadcast; a larger one is joined by shuffle.
BROADCAST_LEAVES = 50_000
#: Low bits of the 63-bit seeded order inside one of its 4096 slices.
SLICE_SHIFT = 51


def form(text: Column) -> Column:
    """The domain of a text by its length in characters."""
    size = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("longform")


def _shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` among the nodes of each parent by ``weight``, none above its ``room``."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    fill = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
    before = siblings.orderBy("fill")
    full = F.col("filled") + F.col("fill") * F.greatest(F.col("open"), F.lit(0.0)) <= F.col("budget")
    return (nodes.withColumn("fill", fill)
            .withColumn("filled", F.sum("room").over(before))
            .withColumn("open", F.sum("weight").over(siblings) - F.sum("weight").over(before))
            .withColumn("full", (F.col("weight") > 0) & (full | (F.sum("room").over(siblings) <= F.col("budget"))))
            .withColumn("left", F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings))
            .withColumn("weights", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings))
            .withColumn("share", F.when(F.col("full"), F.col("room")).when(
                F.col("weight") > 0, F.least("room", F.greatest(F.lit(0.0), F.col("left") * F.col("weight") / F.col("weights"))))
                .otherwise(0.0))
            .drop("fill", "filled", "open", "full", "left", "weights", "budget"))


def budgets(leaves: DataFrame, share: float, max_epochs: int, weights: dict[str, float]) -> DataFrame:
    """``leaves`` (l0, l1, l2, tokens) with ``share``: the tokens each is to give. The budget is
    ``share`` of all tokens. ``weights`` names nodes by path, such as ``article/en``. What lies below a
    node of weight 0 takes nothing, so its parents don't count it as room either."""
    named = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    names = ["l0", "l1", "l2"]
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)) * F.lit(float(share)))
    usable = reduce(lambda a, b: a & b, (
        F.coalesce(named[F.concat_ws("/", *names[:depth])], F.lit(1.0)) > 0 for depth in range(1, 4))) if weights else F.lit(True)
    leaves = leaves.withColumn("usable", F.when(usable, F.col("tokens")).otherwise(0))
    plan = None
    for depth in range(1, 4):
        path = names[:depth]
        own = F.pow(F.col("tokens").cast("double"), F.lit(DAMPING))
        weight = F.coalesce(named[F.concat_ws("/", *path)], own) if weights else own
        nodes = leaves.groupBy(*path).agg(
            F.sum("tokens").alias("tokens"), (F.sum("usable") * float(max_epochs)).alias("room")).withColumn("weight", weight)
        nodes = (nodes.withColumn("budget", total.scalar()) if plan is None
                 else nodes.join(plan.select(*path[:-1], F.col("share").alias("budget")), path[:-1]))
        plan = _shared_out(nodes, path[:-1])
    return plan.select(*names, "tokens", "share")


def mixed(docs: DataFrame, share: float = 1.0, max_epochs: int = 2, seed: int = 17,
          weights: dict[str, float] | None = None, columns: list[str] | None = None) -> DataFrame:
    """The documents of the mixture: ``columns`` (all by default) of ``docs`` in a struct ``row``,
    the labels domain, lang and source, tokens (UTF-8 bytes of text) and epoch, from 1 on. A
    document taken in several epochs has a row for each."""
    weights = WEIGHTS if weights is None else weights
    domain = F.col("domain") if "domain" in docs.columns else form(F.col("text"))
    labels = [F.coalesce(c.cast("string"), F.lit("")).alias(f"l{k}")
              for k, c in enumerate((domain, F.col("lang"), F.col("source")))]
    rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), *labels,
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("tokens"),
                       F.xxhash64("doc_id", "text").alias("mark"))
    folder, names = run_dir(docs.sparkSession, "mixture"), ["l0", "l1", "l2"]
    leaves = written(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), folder, "leaves")
    shares = budgets(leaves, share, max_epochs, weights)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = written(shares.select(*names, whole.cast("long").alias("epochs"),
                                 (F.col("share") - whole * F.col("tokens")).alias("rest")), folder, "shares")
    small = plan.count() <= BROADCAST_LEAVES

    def planned(df: DataFrame, table: DataFrame) -> DataFrame:
        return df.join(F.broadcast(table) if small else table, names)

    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("epochs"), F.col("mark")), 1)
    drawn = (planned(rows.select(*names, "tokens", "mark"), plan)
             .select(*names, "tokens", "rest", order.alias("draw")).withColumn("slice", F.shiftright("draw", SLICE_SHIFT)))
    sums = drawn.groupBy(*names, "slice").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*names).orderBy("slice")
    ends = (sums.withColumn("through", F.sum("sum").over(running)).where("through > rest + 0.5")
            .groupBy(*names).agg(F.min(F.struct("slice", (F.col("through") - F.col("sum")).alias("before"))).alias("end"))
            .select(*names, "end.*"))
    ends = written(ends, folder, "ends")
    inside = planned(drawn, ends.withColumnRenamed("slice", "last")).where("slice = last")
    taken = (inside.withColumn("through", F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("draw")))
             .where("through <= rest + 0.5").groupBy(*names).agg(F.max("draw").alias("draw")))
    limits = ends.join(taken, names, "left").select(
        *names, F.coalesce("draw", F.shiftleft(F.col("slice").cast("long"), SLICE_SHIFT) - 1).alias("limit"))
    final = written(plan.join(limits, names, "left"), folder, "plan")

    copies = F.col("epochs") + F.when(F.col("limit").isNull() | (order <= F.col("limit")), 1).otherwise(0)
    return (planned(rows, final).withColumn("copies", F.least(copies, F.lit(max_epochs))).where("copies > 0")
            .select("row", F.col("l0").alias("domain"), F.col("l1").alias("lang"), F.col("l2").alias("source"), "tokens",
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("epoch")))
