"""Audit the integrity of WARC file replicas using Merkle trees.

The leaves of a tree are the records of one file. Each level-0 node covers the records that start in
one byte range, and each higher node covers ``fan_out`` child nodes. Nodes are keyed by byte offset
rather than record index, so a record lost to corruption does not affect the rest of the tree.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    lpad,
    map_from_entries,
    map_keys,
    map_values,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
)

from plaintscope.llm.corpus import saved
from plaintscope.llm.warc import index_records

RANGE_BYTES = 2**16
FAN_OUT = 16


def audit_replicas(
    replicas: Mapping[str, DataFrame],
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compare replicas and locate damaged records.

    ``replicas`` maps each replica name to a DataFrame accepted by :func:`index_records`.

    The comparison starts at the roots and descends only into mismatched nodes. Output columns are
    ``file``, ``replica``, ``root``, ``status``, ``offset``, ``length``, ``target_uri`` and
    ``repair_from`` (a replica with an intact copy of the record). A file copy with no findings has
    one row with status ``intact``, or ``absent`` if the replica lacks the file. Otherwise there is
    one row per finding:

    * ``corrupt``: a majority of the file's replicas agree on different bytes at this offset.
    * ``missing``: a majority have a record starting at this offset, but this replica does not.
    * ``unexpected``: this replica has a record at this offset, but a majority do not.
    * ``disputed``: there is no majority, e.g. when the only two replicas differ.

    Inserted or deleted bytes shift all later records, so those are reported too. Null content is
    treated as an empty file, and a null file name as ''. Duplicate rows count once. Distinct rows
    with the same file name are treated as one file containing all their records. Other columns are
    ignored, and empty inputs produce no rows.
    """
    if range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "A range needs at least one byte, and a node at least two children"
        )
    indexes = (
        index_records(files).withColumn("replica", lit(name))
        for name, files in replicas.items()
    )
    records = saved(reduce(DataFrame.unionByName, indexes), "records")
    levels = build_merkle_levels(records, range_bytes, fan_out)
    file_roots = (
        levels[-1]
        .groupBy("file")
        .agg(_collect_by_replica(col("digest")).alias("roots"))
    )

    mismatches = file_roots.filter(
        size(array_distinct(map_values("roots"))) > 1
    ).select("file", lit(0).alias("parent"), map_keys("roots").alias("holders"))
    for nodes in reversed(levels[:-1]):
        mismatches = (
            _select_child_nodes(nodes, expr(f"node div {fan_out}"), mismatches)
            .groupBy("file", "node", "holders")
            .agg(count("*").alias("copies"), collect_set("digest").alias("digests"))
            .filter("copies < size(holders) OR size(digests) > 1")
            .selectExpr("file", "node AS parent", "holders")
        )
    findings = _vote_on_records(
        _select_child_nodes(records, expr(f"offset div {range_bytes}"), mismatches)
    )

    replica_roots = file_roots.withColumn(
        "replica", explode(lit(list(replicas)))
    ).select(
        "file",
        "replica",
        lower(F.hex(try_element_at("roots", "replica"))).alias("root"),
    )
    default_status = when(isnull("root"), "absent").otherwise("intact")
    audited = replica_roots.join(findings, ["file", "replica"], "left")
    return audited.withColumn("status", coalesce("status", default_status))


def build_merkle_levels(
    records: DataFrame, range_bytes: int, fan_out: int
) -> list[DataFrame]:
    """Return a DataFrame (``replica``, ``file``, ``node``, ``digest``) per level, roots last."""
    nodes = records.withColumnRenamed("offset", "node")
    max_node = nodes.agg(F.max("node")).first()[0] or 0
    width = range_bytes
    levels = []
    while max_node or not levels:
        # The level and each child's position are hashed too, so moved content changes the root.
        child = concat(lpad(F.hex("node"), 16, "0"), F.hex("digest"))
        children = concat_ws(":", lit(str(len(levels))), sort_array(collect_set(child)))
        parents = nodes.groupBy(
            "replica", "file", expr(f"node div {width}").alias("node")
        )
        nodes = saved(parents.agg(unhex(sha2(children, 256)).alias("digest")), "merkle")
        levels.append(nodes)
        max_node, width = max_node // width, fan_out
    return levels


def _collect_by_replica(value: Column) -> Column:
    return map_from_entries(sort_array(collect_list(struct("replica", value))))


def _select_child_nodes(
    nodes: DataFrame, parent_id: Column, parents: DataFrame
) -> DataFrame:
    return nodes.withColumn("parent", parent_id).join(parents, ["file", "parent"])


def _vote_on_records(records: DataFrame) -> DataFrame:
    """Classify mismatches at each offset by majority vote among the replicas that have the file.

    A replica with no record at an offset votes for its absence.
    """
    record = struct(
        sort_array(collect_set("digest")).alias("digests"),
        F.max("length").alias("length"),
        F.max("target_uri").alias("target_uri"),
    )
    records_by_offset = (
        records.groupBy("file", "offset", "holders", "replica")
        .agg(record.alias("record"))
        .groupBy("file", "offset", "holders")
        .agg(_collect_by_replica(col("record")).alias("held"))
    )

    def get_record(replica: Column) -> Column:
        return try_element_at("held", replica)

    def has_majority(replica: Column) -> Column:
        matching_replicas = F.filter(
            "holders", lambda other: get_record(other).eqNullSafe(get_record(replica))
        )
        return 2 * size(matching_replicas) > size("holders")

    repair_source = col("repair_from")
    actual = get_record(col("replica"))
    expected = get_record(repair_source)
    status = (
        when(repair_source.isNull(), "disputed")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("corrupt")
    )
    reported_record = coalesce(expected, actual)
    return (
        records_by_offset.withColumn(
            "repair_from", get(F.filter("holders", has_majority), 0)
        )
        .withColumn("replica", explode("holders"))
        .filter(repair_source.isNull() | ~actual.eqNullSafe(expected))
        .withColumns({name: reported_record[name] for name in ("length", "target_uri")})
        .withColumn("status", status)
        .select(
            "file", "replica", "status", "offset", "length", "target_uri", repair_source
        )
    )
