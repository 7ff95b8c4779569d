"""Group linked nodes into connected components without collecting a component on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillhouse.llm.workspace import Store
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import with_expressions


def assign_node_ids(df: DataFrame, store: Store) -> DataFrame:
    """Assign monotonically increasing ``node`` ids ordered by ``first``, nulls last.

    The result is materialised so that the ids stay stable if executors are lost.
    """
    ordered = df.orderBy(asc_nulls_last("first"))
    return store(with_expressions(ordered, node="monotonically_increasing_id()"))


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``: its own id unless ``components`` maps it to a smaller one."""
    return with_expressions(
        nodes.join(components, "node", "left"), component="coalesce(component, node)"
    )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, iterating only over those edges."""
    component_mapping = connected_components(edges)
    relabelled = with_component(components.toDF("member", "node"), component_mapping)
    return component_mapping.union(relabelled.select("member", "component"))


def with_representative(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the ``first`` value of the smallest node in each component."""
    representatives = components.join(
        nodes.selectExpr("node AS component", "first AS leader"), "component"
    )
    return with_expressions(
        nodes.join(representatives, "node", "left"), leader="coalesce(leader, first)"
    )
