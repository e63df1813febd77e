"""Connected components over a bipartite link table.

Nodes (for example user ids) are linked through shared hubs (for example
normalised e-mail addresses). Components are found by min-label
propagation: every node starts with its own id as label; each round, every
hub takes the smallest label of its nodes and every node the smallest label
of its hubs. Each round is two joins and two aggregations, all keyed and
partially aggregated, so a hub shared by a third of all nodes costs one
small partial minimum per partition. Each round also jumps every node to
its label's label, so a long chain of links converges in a logarithmic
number of rounds. Labels are checkpointed every round to
the reliable checkpoint folder, which cuts the growing lineage and lets a
lost executor resume from the last round. Rounds repeat until no label
changes; the result is exact with no cap on component size or rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.session import ensure_checkpoint_dir


def bipartite_components(
    links: DataFrame, node: str, hub: str, label: str = "component"
) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``links`` holds (node, hub) rows; rows with a NULL node are ignored and a
    NULL hub links nothing (the node still appears, alone). Returns
    ``(node, label)`` with one row per distinct node.
    """
    ensure_checkpoint_dir(links.sparkSession)
    present = links.where(F.col(node).isNotNull())
    edges = (
        present.where(F.col(hub).isNotNull()).select(node, hub).distinct().checkpoint(eager=True)
    )
    labels = present.select(node).distinct().withColumn(label, F.col(node)).checkpoint(eager=True)
    while True:
        hub_min = edges.join(labels, node).groupBy(hub).agg(F.min(label).alias("_hub_label"))
        proposed = edges.join(hub_min, hub).groupBy(node).agg(F.min("_hub_label").alias("_proposed"))
        moved = labels.join(proposed, node, "left").select(
            node,
            F.least(F.col(label), F.coalesce(F.col("_proposed"), F.col(label))).alias(label),
            F.coalesce(F.col("_proposed") < F.col(label), F.lit(False)).alias("_changed"),
        )
        # Pointer jumping: a node also takes its label's own label, which
        # halves the remaining distance along long chains every round.
        label_of_label = moved.select(F.col(node).alias("_via"), F.col(label).alias("_jump"))
        updated = (
            moved.join(label_of_label, F.col(label) == F.col("_via"), "left")
            .select(
                node,
                F.least(F.col(label), F.coalesce(F.col("_jump"), F.col(label))).alias(label),
                (F.col("_changed") | F.coalesce(F.col("_jump") < F.col(label), F.lit(False))).alias("_changed"),
            )
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def component_sizes(labels: DataFrame, label: str = "component", size: str = "component_size") -> DataFrame:
    """Attach the number of nodes of each component to every node row."""
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, label)
