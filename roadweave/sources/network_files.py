"""Network tables on disk: JSON lines, CSV or Parquet, always read with declared
schemas.

Layout under a network folder: ``nodes/`` and ``links/``.  JSON keeps the
nested form (``point``, ``points``).  CSV flattens nodes to ``id,lon,lat`` and
writes link geometry as WKT ``LINESTRING (lon lat, lon lat)``.  CSV is read as
text and cast column by column, so a bad field becomes null instead of
silently nulling its whole row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

FORMATS = ("json", "csv", "parquet")

NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN"
_PAIR = rf"(?:{NUMBER})\s+(?:{NUMBER})"
LINESTRING_PATTERN = rf"^\s*LINESTRING\s*\(\s*{_PAIR}(?:\s*,\s*{_PAIR})*\s*\)\s*$"


def check_format(fmt: str | None) -> str:
    f = (fmt or "json").strip().lower()
    if f not in FORMATS:
        raise ValueError(f"unknown network format {fmt!r}; expected one of {FORMATS}")
    return f


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(_text_schema(schema)).option("header", True).option("mode", "PERMISSIVE").csv(path)


# -- geometry as WKT ---------------------------------------------------------
def linestring_wkt(points: Column) -> Column:
    """``LINESTRING (lon lat, lon lat, ...)``; numbers print so that they parse
    back to the same double."""
    coords = F.transform(points, lambda p: F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string")))
    return F.when(points.isNotNull(), F.concat(F.lit("LINESTRING ("), F.array_join(coords, ", "), F.lit(")")))


def parse_linestring(geom: Column) -> Column:
    """Points of a WKT line string; null when the text does not parse."""
    inner = F.regexp_extract(geom, r"\(\s*(.*?)\s*\)", 1)
    pairs = F.split(inner, r"\s*,\s*")
    pts = F.transform(
        pairs,
        lambda p: F.struct(
            F.split(F.trim(p), r"\s+")[0].try_cast("double").alias("lon"),
            F.split(F.trim(p), r"\s+")[1].try_cast("double").alias("lat"),
        ),
    )
    return F.when(geom.rlike(LINESTRING_PATTERN), pts)


# -- nodes -------------------------------------------------------------------
def nodes_to_csv_rows(nodes: DataFrame) -> DataFrame:
    return nodes.select("id", F.col("point.lon").alias("lon"), F.col("point.lat").alias("lat"))


def write_nodes(nodes: DataFrame, path: str, fmt: str = "json", files: int = 0) -> None:
    fmt = check_format(fmt)
    df = nodes.repartitionByRange(files, "id") if files and files > 0 else nodes
    w = (nodes_to_csv_rows(df) if fmt == "csv" else df).write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)


def read_nodes_csv_flat(spark: SparkSession, path: str) -> DataFrame:
    """id, lon, lat from a node CSV; a line whose id does not parse is dropped."""
    raw = _read_csv_text(spark, path, schemas.NODES_CSV)
    return raw.select(
        F.col("id").try_cast("long").alias("id"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("lat").try_cast("double").alias("lat"),
    ).where(F.col("id").isNotNull())


def read_nodes(spark: SparkSession, path: str, fmt: str = "json", partitions: int = 0) -> DataFrame:
    """Network nodes (id, point) with the declared schema; ``partitions`` > 0
    spreads them over that many partitions by id."""
    fmt = check_format(fmt)
    if fmt == "csv":
        flat = read_nodes_csv_flat(spark, path)
        df = flat.select("id", F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat")).alias("point"))
    elif fmt == "json":
        df = spark.read.schema(schemas.NETWORK_NODES).json(path)
    else:
        df = spark.read.schema(schemas.NETWORK_NODES).parquet(path)
    return df.repartition(partitions, "id") if partitions and partitions > 0 else df


# -- links -------------------------------------------------------------------
LINK_COLUMNS = ["id", "tail", "head", "length", "speed", "drivingDirection"]


def links_to_csv_rows(links: DataFrame) -> DataFrame:
    return links.select(*LINK_COLUMNS, linestring_wkt(F.col("points")).alias("geom"))


def write_links(links: DataFrame, path: str, fmt: str = "json", files: int = 0) -> None:
    fmt = check_format(fmt)
    df = links.repartitionByRange(files, "id") if files and files > 0 else links
    if fmt == "csv":
        links_to_csv_rows(df).write.mode("overwrite").option("header", True).csv(path)
    elif fmt == "json":
        df.write.mode("overwrite").json(path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_links_csv_flat(spark: SparkSession, path: str) -> DataFrame:
    """Link CSV rows with geom kept as text; a line whose id does not parse is dropped."""
    raw = _read_csv_text(spark, path, schemas.LINKS_CSV)
    types = {f.name: f.dataType for f in schemas.LINKS_CSV.fields}
    return raw.select(
        *[F.col(c).try_cast(types[c]).alias(c) for c in LINK_COLUMNS], F.col("geom")
    ).where(F.col("id").isNotNull())


def read_links(spark: SparkSession, path: str, fmt: str = "json", partitions: int = 0) -> DataFrame:
    """Network links with the declared schema; CSV geometry is parsed from WKT."""
    fmt = check_format(fmt)
    if fmt == "csv":
        flat = read_links_csv_flat(spark, path)
        df = flat.select(*LINK_COLUMNS, parse_linestring(F.col("geom")).alias("points"))
    elif fmt == "json":
        df = spark.read.schema(schemas.NETWORK_LINKS).json(path)
    else:
        df = spark.read.schema(schemas.NETWORK_LINKS).parquet(path)
    return df.repartition(partitions, "id") if partitions and partitions > 0 else df


def write_network(nodes: DataFrame, links: DataFrame, folder: str, fmt: str = "json") -> None:
    """Overwrite ``folder/nodes`` and ``folder/links`` in the given format."""
    write_nodes(nodes, f"{folder}/nodes", fmt)
    write_links(links, f"{folder}/links", fmt)


def read_network(spark: SparkSession, folder: str, fmt: str = "json", partitions: int = 0) -> tuple[DataFrame, DataFrame]:
    return (
        read_nodes(spark, f"{folder}/nodes", fmt, partitions),
        read_links(spark, f"{folder}/links", fmt, partitions),
    )


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to the end at ``path``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def data_files(spark: SparkSession, path: str, fmt: str) -> int:
    """Number of data files of a written table."""
    fmt = check_format(fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if fmt == "json":
        reader = reader.schema("id long")
    return len(reader.load(path).inputFiles())


# -- routing outputs ----------------------------------------------------------
PATH_TREE_FOLDER = "shortest-path-vertices"


def write_path_tree(tree: DataFrame, folder: str) -> str:
    """Write id,minCost,predecessor with a header into ``folder/shortest-path-vertices``."""
    path = f"{folder}/{PATH_TREE_FOLDER}"
    tree.select("id", "minCost", "predecessor").write.mode("overwrite").option("header", True).csv(path)
    return path


def read_path_tree(spark: SparkSession, path: str) -> DataFrame:
    raw = _read_csv_text(spark, path, schemas.PATH_TREE)
    return raw.select(
        F.col("id").try_cast("long").alias("id"),
        F.col("minCost").try_cast("double").alias("minCost"),
        F.col("predecessor").try_cast("long").alias("predecessor"),
    ).where(F.col("id").isNotNull())


def landmark_text(per_vertex: DataFrame, vertex_ids: DataFrame, value: str = "cost", integer: bool = False) -> DataFrame:
    """One row per vertex: ``landmarksDistance`` joins ``L -> c`` entries with
    ``" | "`` in ascending landmark order; empty when no landmark is reachable.
    ``per_vertex``: id, landmark, <value>."""
    v = F.col(value).cast("long") if integer else F.col(value).cast("double")
    entries = per_vertex.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("landmark", v.alias("v")))).alias("_e"))
    text = F.array_join(
        F.transform("_e", lambda e: F.concat_ws(" -> ", e["landmark"].cast("string"), e["v"].cast("string"))), " | "
    )
    return vertex_ids.select("id").join(entries.select("id", text.alias("landmarksDistance")), "id", "left").select(
        "id", F.coalesce(F.col("landmarksDistance"), F.lit("")).alias("landmarksDistance")
    )


def write_landmark_text(rows: DataFrame, path: str) -> str:
    rows.select("id", "landmarksDistance").write.mode("overwrite").option("header", True).csv(path)
    return path


def read_landmark_text(spark: SparkSession, path: str) -> DataFrame:
    raw = _read_csv_text(spark, path, schemas.LANDMARK_DISTANCES)
    return raw.select(
        F.col("id").try_cast("long").alias("id"),
        F.coalesce(F.col("landmarksDistance"), F.lit("")).alias("landmarksDistance"),
    ).where(F.col("id").isNotNull())


def parse_landmark_text(rows: DataFrame) -> DataFrame:
    """Back from text to (id, landmark, value) rows."""
    entries = F.split(F.col("landmarksDistance"), r"\s*\|\s*")
    return (
        rows.where(F.length("landmarksDistance") > 0)
        .select("id", F.explode(entries).alias("_e"))
        .select(
            "id",
            F.split("_e", r"\s*->\s*")[0].try_cast("long").alias("landmark"),
            F.split("_e", r"\s*->\s*")[1].try_cast("double").alias("value"),
        )
    )
