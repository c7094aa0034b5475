"""Readers and writers for headerless ``id,id`` text files: edge lists, clusterings and matchings."""

from codecs import BOM_UTF8
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coterie.functions.lines import edge_line_error, first_id, second_id
from coterie.operators.edges import canonicalize_edges
from coterie.operators.joins import join_lookup
from coterie.sources.checkpoints import checkpoint
from coterie.sources.storage import FileSystem

CLUSTERING_LINE_EXPR = (
    "concat(CAST(vertex_id AS STRING), ',', CAST(cluster_id AS STRING)) AS line_text"
)


class HiddenFileError(OSError):
    """Raised when Spark would silently skip an input file because its name marks it as hidden."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``(file_name, line_text)``, splitting on line feeds only."""
    # Spark reports the name URI-encoded, where a plus sign is literal, so escape it before decoding.
    return _scan(
        spark, path, "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    )


def has_byte_order_mark(spark: SparkSession, path: str) -> bool:
    """Return whether any file at ``path`` starts with a UTF-8 byte order mark, which Spark silently strips."""
    return BOM_UTF8 in FileSystem(spark, path).openings(path, len(BOM_UTF8))


def _scan(spark: SparkSession, path: str, *metadata_exprs: str) -> DataFrame:
    if hidden := FileSystem(spark, path).hidden_files(path):
        raise HiddenFileError(
            f"Spark skips files whose names start with _ or . so please rename {hidden[0]}"
        )
    return spark.read.text(path, lineSep="\n").selectExpr(
        *metadata_exprs, "value AS line_text"
    )


def parse_pairs(
    lines_df: DataFrame,
    first_col: str = "src",
    second_col: str = "dst",
    extra_columns: bool = False,
) -> DataFrame:
    """Add the two ids of each ``line_text`` and ``well_formed``. Both ids are null on a malformed line.

    Trailing commas are always allowed, and further fields if ``extra_columns`` is set. Works on
    streams as well.
    """
    ids = f"struct({first_id('line_text', extra_columns)} AS {first_col}, {second_id('line_text')} AS {second_col})"
    well_formed = f"{first_col} IS NOT NULL AND {second_col} IS NOT NULL"
    # The generator blocks predicate pushdown, so the regex is evaluated only once per line.
    return lines_df.selectExpr("*", f"inline(array({ids}))").selectExpr(
        *lines_df.columns,
        f"{well_formed} AS well_formed",
        f"IF({well_formed}, {first_col}, NULL) AS {first_col}",
        f"IF({well_formed}, {second_col}, NULL) AS {second_col}",
    )


def find_malformed_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed as edges, with a ``reason`` column."""
    malformed_df = parse_pairs(lines_df).where("NOT well_formed")
    return malformed_df.selectExpr(
        *lines_df.columns, f"{edge_line_error('line_text')} AS reason"
    )


def read_edges(
    spark: SparkSession, path: str, extra_columns: bool = False
) -> DataFrame:
    """``(src, dst)`` as written. A malformed line fails the job that reads it, naming file and line."""
    return _read_pairs_strict(spark, path, "src", "dst", extra_columns)


def read_clustering(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(vertex_id, cluster_id)`` from the first two fields of each line."""
    return _read_pairs_strict(
        spark, path, "vertex_id", "cluster_id", extra_columns=True
    )


def read_matching(spark: SparkSession, path: str) -> DataFrame:
    """Read matched pairs as ``(src, dst)`` with the smaller id first. Duplicates are preserved."""
    return canonicalize_edges(read_edges(spark, path, extra_columns=True))


def _read_pairs_strict(
    spark: SparkSession, path: str, first_col: str, second_col: str, extra_columns: bool
) -> DataFrame:
    error_expr = (
        "raise_error(format_string('malformed line in %s: [%s]', file_path, line_text))"
    )
    pairs_df = parse_pairs(
        _scan(spark, path, "_metadata.file_path"), first_col, second_col, extra_columns
    )
    return pairs_df.selectExpr(
        *(
            f"coalesce({column}, {error_expr}) AS {column}"
            for column in (first_col, second_col)
        )
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, line_text)``, numbering lines from 1 in file order.

    Input splits are read in parallel and numbered independently. Only the per-split line counts are
    shuffled to a single partition, to compute each split's offset.
    """
    split_keys = ["file_name", "split_start"]
    metadata_exprs = "_metadata.file_name", "_metadata.file_block_start AS split_start"
    lines_df = checkpoint(
        _scan(spark, path, *metadata_exprs, "monotonically_increasing_id() AS position")
    ).frame
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(expr("count(1) AS n_lines"), expr("max(position) AS last_position"))
        .selectExpr(
            *split_keys,
            "sum(n_lines) OVER (ORDER BY file_name, split_start) - last_position AS shift",
        )
    )
    return join_lookup(lines_df, offsets_df, split_keys).selectExpr(
        "position + shift AS line_no", "line_text"
    )


def write_edges(edges_df: DataFrame, path: str) -> None:
    """Write ``src,dst`` lines to a new directory in parallel, dropping edges with a null endpoint."""
    edges_df.select("src", "dst").dropna().write.csv(path)


def write_clustering(
    clustering_df: DataFrame, path: str, single_file: bool = True
) -> None:
    """Write ``vertex,cluster`` lines in lexicographic order to a new directory, published with a single rename.

    The sort is always distributed. With ``single_file``, one task then streams the sorted partitions into
    the file line by line. Disable it to write ordered part files in parallel.
    """
    fs = FileSystem(clustering_df.sparkSession, path)
    fs.require_absent(path)
    with fs.workspace(beside=path) as tmp_dir:
        _write_sorted(
            clustering_df.selectExpr(CLUSTERING_LINE_EXPR),
            f"{tmp_dir}/lines",
            single_file,
        )
        fs.publish(f"{tmp_dir}/lines", path)


def write_clustering_per_graph(
    clusterings_df: DataFrame, graphs_df: DataFrame, path: str
) -> None:
    """Write ``<path>/clustering-<name>`` for every name in the single-column ``graphs_df``.

    All graphs share one sort. Only the few that span multiple tasks are rewritten as a single file. A graph
    without vertices gets an empty file.
    """
    spark, (name_col,) = graphs_df.sparkSession, graphs_df.columns
    fs = FileSystem(spark, path)
    fs.require_absent(path)
    # Graph names can be arbitrary strings, so partition the staged output by their hash.
    digest_expr = f"sha2({name_col}, 256) AS graph"
    with fs.workspace(beside=path) as tmp_dir:
        lines_df = clusterings_df.selectExpr(digest_expr, CLUSTERING_LINE_EXPR).orderBy(
            "graph", "line_text"
        )
        lines_df.write.partitionBy("graph").text(f"{tmp_dir}/parts")
        fs.make_folder(f"{tmp_dir}/named")
        for name, digest in graphs_df.selectExpr(
            name_col, digest_expr
        ).toLocalIterator():
            target, graph_dir = (
                f"{tmp_dir}/named/clustering-{quote(name, safe='')}",
                f"{tmp_dir}/parts/graph={digest}",
            )
            if len(part_files := fs.list_files(graph_dir, "part-")) > 1:
                _write_sorted(
                    _scan(spark, graph_dir), f"{tmp_dir}/{digest}", single_file=True
                )
                part_files = fs.list_files(f"{tmp_dir}/{digest}", "part-")
            if part_files:
                fs.publish(*part_files, target)
            else:
                fs.publish_text(target, "")
        fs.publish(f"{tmp_dir}/named", path)


def _write_sorted(lines_df: DataFrame, path: str, single_file: bool) -> None:
    sorted_df = lines_df.orderBy("line_text")
    if single_file:
        # Without the checkpoint, coalesce(1) would make a single task sort every partition as well.
        checkpoint(sorted_df).frame.coalesce(1).write.option(
            "maxRecordsPerFile", 0
        ).text(path)
    else:
        sorted_df.write.text(path)
