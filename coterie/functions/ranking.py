"""SQL expressions for deterministic pseudo-random ordering of vertices and edges."""

from collections.abc import Sequence

PRIORITY_BUCKET_BITS = 6
PRIORITY_BUCKETS_PER_COLUMN = 10


def priority(seed: int, *ids: str) -> str:
    """Build a 60-bit priority from the first 15 hex digits of the MD5 of ``<seed>:<id>[:<id>...]``.

    Unlike ``rand(seed)``, it depends only on the seed and ids, so partitioning and task retries cannot
    change the result. Lower values rank first.
    """
    return f"CAST(conv({priority_hex(seed, *ids)}, 16, 10) AS BIGINT)"


def priority_hex(seed: int, *ids: str) -> str:
    """Build the hex form of :func:`priority`, which has the same sort order and is cheaper to compute."""
    fields = ", ".join(f"CAST({column} AS STRING)" for column in ids)
    return f"substr(md5(concat_ws(':', '{int(seed)}', {fields})), 1, 15)"


def pack_priority_buckets(seeds: Sequence[int], vertex: str) -> list[str]:
    """Build aliased columns that bit-pack a vertex's 6-bit priority bucket for each seed.

    Buckets are non-decreasing in the priority value. The scale is logarithmic, so the top-ranked neighbour rarely
    shares its bucket with another, whether the vertex has few neighbours or many.
    """
    columns = [[] for _ in range(0, len(seeds), PRIORITY_BUCKETS_PER_COLUMN)]
    for seed_index, seed in enumerate(seeds):
        column, slot = divmod(seed_index, PRIORITY_BUCKETS_PER_COLUMN)
        top_bits = f"bigint(conv(substr({priority_hex(seed, vertex)}, 1, 5), 16, 10))"
        columns[column].append(
            f"shiftleft(greatest(floor(4 * log2({top_bits} + 1)) - 17, 0L), {PRIORITY_BUCKET_BITS * slot})"
        )
    return [
        f"{' | '.join(buckets)} AS grades_{column}"
        for column, buckets in enumerate(columns)
    ]


def unpack_priority_bucket(seed_index: int, prefix: str = "") -> str:
    """Extract one seed's bucket from the :func:`pack_priority_buckets` columns, whose names start with ``prefix``."""
    column, slot = divmod(seed_index, PRIORITY_BUCKETS_PER_COLUMN)
    return f"(shiftright({prefix}grades_{column}, {PRIORITY_BUCKET_BITS * slot}) & {(1 << PRIORITY_BUCKET_BITS) - 1})"


def rank(seed: int, vertex: str) -> str:
    """Build a struct sort key that orders vertices by priority, then id. Its ``id`` field holds the vertex."""
    return f"struct({priority(seed, vertex)} AS priority, {vertex} AS id)"


def degree_band(degree: str) -> str:
    """Bucket a degree by its bit length: 1 for degree 1, 2 for degrees 2 and 3, and so on."""
    return f"length(bin({degree}))"


def stratified_priority(seed: int, vertex: str, degree: str) -> str:
    """Build a priority that ranks low degree bands first, so a hub cannot claim its followers as a pivot."""
    return (
        f"struct({degree_band(degree)} AS band, {priority(seed, vertex)} AS priority)"
    )
