"""Node-type groups and the account journey flow.

The five node types with the most live nodes overall become named groups and
every other type is ``other``. The group table never has more than six rows,
which is what makes broadcasting it and ranking it in one partition safe.

The journey is one state row per account (nodes built, main node group,
product class, sandbox, production, templates, paid add-on). Accounts are
counted once per distinct state (a few hundred states at most); edges and
outcomes are conditional sums over those counts, expanded into rows with
``inline``. Flows are not conserved by design: the
"both" class feeds sandbox and templates independently, and the sandbox and
template steps count every account that reached them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traction.functions.expressions import category_label, percent

TOP_TYPES = 5
OTHER = "other"
PRODUCT_CLASSES = ("workflows_only", "addon_only", "both")


def top_node_types(usage: DataFrame, k: int = TOP_TYPES) -> DataFrame:
    """The ``k`` node types with the most live nodes over all accounts (ties
    to the smaller type id) and their group labels: at most ``k`` rows."""
    totals = usage.groupBy("node_type_id").agg(F.sum("nodes_created").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("node_type_id")).limit(k)
    return top.select("node_type_id", category_label("node_type_id").alias("top_group"))


def label_node_groups(usage: DataFrame, k: int = TOP_TYPES) -> DataFrame:
    """Node usage rows with their ``node_group`` (a top type's label or ``other``)."""
    top = F.broadcast(top_node_types(usage, k))
    return (usage.join(top, "node_type_id", "left")
            .withColumn("node_group", F.coalesce(F.col("top_group"), F.lit(OTHER)))
            .drop("top_group"))


def group_popularity(usage_groups: DataFrame, node_flags: DataFrame) -> DataFrame:
    """Per group with live nodes: nodes over all accounts, population accounts
    using it (``node_flags`` holds the population's ``node_groups``) and its
    rank by accounts (ties by label), with ``other`` always last."""
    totals = usage_groups.groupBy("node_group").agg(F.sum("nodes_created").alias("total_nodes"))
    using = (node_flags.select(F.explode("node_groups").alias("node_group"))
             .groupBy("node_group").agg(F.count(F.lit(1)).alias("accounts_using")))
    joined = (totals.join(using, "node_group", "left")
              .withColumn("accounts_using", F.coalesce("accounts_using", F.lit(0).cast("long"))))
    # At most six groups: a single-partition window over them is bounded.
    order = Window.orderBy((F.col("node_group") == OTHER).asc(), F.desc("accounts_using"),
                           F.asc("node_group"))
    return joined.withColumn("rank", F.row_number().over(order).cast("int"))


def primary_group(node_flags: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each account's best-ranked group among its own, or null without nodes.

    This is the group ranked highest by popularity, not the account's most
    used type. ``ranks`` has at most six rows and is broadcast.
    """
    exploded = node_flags.select("company_id", F.explode("node_groups").alias("node_group"))
    best = (exploded.join(F.broadcast(ranks.select("node_group", "rank")), "node_group", "inner")
            .groupBy("company_id").agg(F.min("rank").alias("best_rank")))
    names = F.broadcast(ranks.select(F.col("rank").alias("best_rank"),
                                     F.col("node_group").alias("primary_group")))
    return best.join(names, "best_rank", "inner").select("company_id", "primary_group")


def product_class(ran: Column, addon: Column) -> Column:
    """'both', 'workflows_only', 'addon_only' or 'none'."""
    return (F.when(ran & addon, "both").when(ran, "workflows_only")
            .when(addon, "addon_only").otherwise("none"))


STATE_COLUMNS = ["company_id", "created_node", "primary_group", "product_class", "has_sandbox",
                 "has_prod_exec", "has_template_usage", "addon_active"]


def journey_states(features: DataFrame, primary: DataFrame) -> DataFrame:
    """One journey state per account. ``features`` carries the node,
    execution, subscription and template flags of the population."""
    return (features.join(primary, "company_id", "left")
            .withColumn("primary_group", F.when(F.col("created_node"), F.col("primary_group")))
            .withColumn("product_class", product_class(F.col("has_workflow"), F.col("has_addon")))
            .select(*STATE_COLUMNS))


def _fixed_edge_specs() -> list[tuple[str, str, Column]]:
    """(source, target, predicate) for the edges that do not depend on groups."""
    cls = F.col("product_class")
    created = F.col("created_node")
    engaged = cls != "none"
    sandbox = F.col("has_sandbox")
    templates = F.col("has_template_usage")
    specs = [("signups", "created_node", created), ("signups", "no_node", ~created)]
    specs += [("no_node", c, ~created & (cls == c)) for c in PRODUCT_CLASSES]
    specs.append(("no_node", "no_further_action", ~created & ~engaged))
    specs += [
        ("workflows_only", "sandbox", (cls == "workflows_only") & sandbox),
        ("workflows_only", "dropped", (cls == "workflows_only") & ~sandbox),
        ("addon_only", "templates", (cls == "addon_only") & templates),
        ("addon_only", "dropped", (cls == "addon_only") & ~templates),
        ("both", "sandbox", (cls == "both") & sandbox),
        ("both", "templates", (cls == "both") & templates),
        ("sandbox", "production", sandbox & F.col("has_prod_exec")),
        ("sandbox", "dropped", sandbox & ~F.col("has_prod_exec")),
        ("templates", "paid_addon", templates & F.col("addon_active")),
        ("templates", "dropped", templates & ~F.col("addon_active")),
    ]
    return specs


def state_counts(states: DataFrame) -> DataFrame:
    """Accounts per distinct journey state. There are at most a few hundred
    states (two node flags, seven groups, four classes, four flags), so
    everything computed from this table after the one aggregation is small."""
    return states.groupBy(*STATE_COLUMNS[1:]).agg(F.count(F.lit(1)).alias("n"))


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("n"))), F.lit(0)).cast("long")


def _group_counts(counts: DataFrame) -> DataFrame:
    """Accounts per (primary group, product class) among node builders."""
    return (counts.where(F.col("created_node") & F.col("primary_group").isNotNull())
            .groupBy("primary_group", "product_class").agg(F.sum("n").cast("long").alias("accounts")))


def journey_edges(states: DataFrame) -> DataFrame:
    """Weighted flow edges ``(source, target, accounts)``; zero edges dropped.

    The "both" class flows to sandbox and to templates independently, and its
    drop-off is ``max(0, both - sandbox - templates)`` taken on the totals.
    """
    counts = state_counts(states)
    specs = _fixed_edge_specs()
    cls = F.col("product_class")
    aggs = [_weighted(cond).alias(f"e{i}") for i, (_, _, cond) in enumerate(specs)]
    aggs += [_weighted(cls == "both").alias("both_n"),
             _weighted((cls == "both") & F.col("has_sandbox")).alias("both_s"),
             _weighted((cls == "both") & F.col("has_template_usage")).alias("both_t")]
    entries = [F.struct(F.lit(s).alias("source"), F.lit(t).alias("target"), F.col(f"e{i}").alias("accounts"))
               for i, (s, t, _) in enumerate(specs)]
    both_drop = F.greatest(F.lit(0).cast("long"), F.col("both_n") - F.col("both_s") - F.col("both_t"))
    entries.append(F.struct(F.lit("both").alias("source"), F.lit("dropped").alias("target"),
                            both_drop.alias("accounts")))
    fixed = counts.agg(*aggs).select(F.inline(F.array(*entries)))

    per_group = _group_counts(counts)
    label = F.concat(F.lit("group:"), F.col("primary_group"))
    into_group = per_group.select(F.lit("created_node").alias("source"), label.alias("target"), "accounts")
    out_of_group = per_group.select(
        label.alias("source"),
        F.when(F.col("product_class") == "none", F.lit("dropped")).otherwise(F.col("product_class")).alias("target"),
        "accounts")
    return (fixed.unionByName(into_group).unionByName(out_of_group)
            .groupBy("source", "target").agg(F.sum("accounts").cast("long").alias("accounts"))
            .where(F.col("accounts") > 0))


def journey_outcomes(states: DataFrame) -> DataFrame:
    """Accounts and share of signups at every flow node. The end states
    production, paid add-on and no further action are counted directly;
    dropped is the remainder and may be negative, as flows are not conserved.
    """
    counts = state_counts(states)
    cls = F.col("product_class")
    created = F.col("created_node")
    nodes = [
        ("signups", F.lit(True)), ("created_node", created), ("no_node", ~created),
        ("ran_workflows", cls.isin("workflows_only", "both")),
        ("started_addon", cls.isin("addon_only", "both")),
        ("both", cls == "both"),
        ("sandbox", F.col("has_sandbox")),
        ("templates", F.col("has_template_usage")),
        ("production", F.col("has_prod_exec")),
        ("paid_addon", F.col("addon_active")),
        ("no_further_action", ~created & (cls == "none")),
    ]
    row = counts.agg(*[_weighted(c).alias(f"n{i}") for i, (_, c) in enumerate(nodes)])
    idx = {name: i for i, (name, _) in enumerate(nodes)}
    dropped = (F.col("n0") - F.col(f"n{idx['production']}") - F.col(f"n{idx['paid_addon']}")
               - F.col(f"n{idx['no_further_action']}"))
    entries = [F.struct(F.lit(n).alias("node"), F.col(f"n{i}").alias("accounts")) for i, (n, _) in enumerate(nodes)]
    entries.append(F.struct(F.lit("dropped").alias("node"), dropped.alias("accounts")))
    fixed = row.select(F.inline(F.array(*entries)), F.col("n0").alias("total"))
    groups = (_group_counts(counts).groupBy("primary_group").agg(F.sum("accounts").cast("long").alias("accounts"))
              .select(F.concat(F.lit("group:"), F.col("primary_group")).alias("node"), "accounts"))
    # The union holds at most twenty aggregated rows, so one window over all
    # of them (a single partition) is bounded.
    total = F.max("total").over(Window.partitionBy())
    return (fixed.unionByName(groups, allowMissingColumns=True)
            .withColumn("pct_of_signups", percent("accounts", total)).drop("total"))
