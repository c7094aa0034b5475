"""Sequential reference implementations in pure Python. Edges are lists of canonically ordered pairs."""

from collections import Counter, defaultdict
from hashlib import md5
from itertools import combinations


def orient_edges(rows):
    return [(min(a, b), max(a, b)) for a, b in rows if a is not None and b is not None]


def simple(rows):
    return sorted({(a, b) for a, b in orient_edges(rows) if a != b})


def neighbors(edges):
    """Build adjacency lists, keeping duplicate edges and counting each self-loop twice."""
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    return dict(adjacency)


def priority(*fields):
    return int(md5(":".join(map(str, fields)).encode()).hexdigest()[:15], 16)


def make_rank_key(seed):
    return lambda vertex: (priority(seed, vertex), vertex)


def stratified(edges, seed):
    adjacency = neighbors(edges)
    return lambda vertex: (
        len(adjacency[vertex]).bit_length(),
        priority(seed, vertex),
        vertex,
    )


def align_labels(edges, stored_labels):
    return {vertex: stored_labels.get(vertex, vertex) for vertex in neighbors(edges)}


def cost(edges, labels):
    n_intra_cluster_pairs = sum(
        size * (size - 1) // 2 for size in Counter(labels.values()).values()
    )
    return n_intra_cluster_pairs + sum(
        -1 if labels[a] == labels[b] else 1 for a, b in edges
    )


def cost_over_all_pairs(edges, labels):
    edge_set = set(edges)
    return sum(
        ((a, b) in edge_set) != (labels[a] == labels[b])
        for a, b in combinations(sorted(labels), 2)
    )


def one_round(edges, rank):
    return {
        vertex: min([vertex, *neighbor_ids], key=rank)
        for vertex, neighbor_ids in neighbors(edges).items()
    }


def multi_round(edges, rank):
    adjacency, labels = neighbors(edges), {}
    for vertex in sorted(adjacency, key=rank):
        if vertex not in labels:
            for member in [vertex, *adjacency[vertex]]:
                labels.setdefault(member, vertex)
    return labels


def trace_pivot_rounds(edges, rank):
    adjacency = neighbors(edges)
    active, trace = set(adjacency), []
    while active:
        pivots = {
            v
            for v in active
            if all(
                rank(v) < rank(neighbor)
                for neighbor in adjacency[v]
                if neighbor in active
            )
        }
        assigned = {
            neighbor for pivot in pivots for neighbor in adjacency[pivot]
        } & active
        n_edges = sum(a in active and b in active for a, b in edges)
        trace.append((len(trace) + 1, len(active), n_edges, len(pivots), len(assigned)))
        active -= pivots | assigned
    return trace


def best_trial(edges, method=one_round, n_seeds=10):
    """Return the labels of the lowest-cost trial and the costs of all trials."""
    trials = [method(edges, make_rank_key(seed)) for seed in range(n_seeds)]
    costs = [cost(edges, labels) for labels in trials]
    return trials[costs.index(min(costs))], costs


def proposals(edges, labels, offset=0):
    """Return each vertex's best negative-score move as ``{vertex: (score, target)}``.

    The default offset gives the standard score; ``offset=1`` gives the exact cost delta.
    """
    sizes, best_moves = Counter(labels.values()), {}
    for vertex, neighbor_ids in neighbors(edges).items():
        current, edge_counts = labels[vertex], Counter(
            labels[neighbor] for neighbor in neighbor_ids
        )
        candidates = [
            (2 * (edge_counts[current] - n) + sizes[c] - sizes[current] + offset, c)
            for c, n in edge_counts.items()
            if c != current
        ]
        if candidates and min(candidates)[0] < 0:
            best_moves[vertex] = min(candidates)
    return best_moves


def refine(edges, labels, max_sweeps=3):
    """Return the refined labels and a trace of ``(sweep, n_moved, cost, accepted)``, starting at sweep 0."""
    trace = [(0, 0, cost(edges, labels), True)]
    for sweep in range(1, max_sweeps + 1):
        moves = {
            vertex: target for vertex, (_, target) in proposals(edges, labels).items()
        }
        new_cost = cost(edges, labels | moves)
        trace.append((sweep, len(moves), new_cost, new_cost < trace[-1][2]))
        if not trace[-1][3]:
            break
        labels = labels | moves
    return labels, trace


def refine_exact(edges, labels, n_sweeps=3):
    for _ in range(n_sweeps):
        seen_clusters, moves = set(), {}
        for _, vertex, target in sorted(
            (delta, v, c) for v, (delta, c) in proposals(edges, labels, 1).items()
        ):
            if seen_clusters.isdisjoint((labels[vertex], target)):
                moves[vertex] = target
            seen_clusters |= {labels[vertex], target}
        labels = labels | moves
    return labels


def merge_until_stable(edges, labels):
    """Return the final labels and ``(source, target, round, merged_size, cost_delta)`` for each cluster merge."""
    history, round_no = [], 1
    while True:
        sizes = Counter(labels.values())
        edge_counts = Counter(
            pair
            for a, b in edges
            for pair in ((labels[a], labels[b]), (labels[b], labels[a]))
        )
        best_merges = {}
        for (source, target), n_edges in edge_counts.items():
            candidate = (sizes[source] * sizes[target] - 2 * n_edges, target)
            if source != target and candidate[0] < 0:
                best_merges[source] = min(best_merges.get(source, candidate), candidate)
        merge_targets = {
            source: target
            for source, (_, target) in best_merges.items()
            if target < source and best_merges[target][1] == source
        }
        if not merge_targets:
            return labels, history
        history += [
            (
                source,
                target,
                round_no,
                sizes[source] + sizes[target],
                best_merges[source][0],
            )
            for source, target in merge_targets.items()
        ]
        labels, round_no = {
            vertex: merge_targets.get(label, label) for vertex, label in labels.items()
        }, round_no + 1


def components(vertices, edges):
    adjacency, labels = neighbors(edges), {}
    for start in sorted(vertices):
        frontier = [start]
        while frontier:
            if (vertex := frontier.pop()) not in labels:
                labels[vertex] = start
                frontier += adjacency.get(vertex, [])
    return labels


def greedy_matching(ordered_edges):
    matched, pairs = set(), []
    for edge in ordered_edges:
        if matched.isdisjoint(edge):
            matched.update(edge)
            pairs.append(edge)
    return pairs


def assert_maximal_matching(edges, pairs):
    matched = {vertex for pair in pairs for vertex in pair}
    assert set(pairs) <= set(edges)
    assert len(matched) == 2 * len(pairs)
    assert not [edge for edge in edges if matched.isdisjoint(edge)]


def assert_no_length_3_augmenting_path(edges, pairs):
    adjacency = neighbors(edges)
    matched = {vertex for pair in pairs for vertex in pair}
    for a, b in pairs:
        unmatched_a = set(adjacency[a]) - matched
        unmatched_b = set(adjacency[b]) - matched
        assert not (unmatched_a and unmatched_b and len(unmatched_a | unmatched_b) > 1)


def assert_maximal_disjoint_triples(edges, triples):
    edge_set = set(edges)
    used_pairs = Counter(
        pair
        for center, a, b in triples
        for pair in orient_edges([(center, a), (center, b), (a, b)])
    )
    assert set(used_pairs.values()) <= {1}
    for center, a, b in triples:
        assert (
            a < b
            and (a, b) not in edge_set
            and edge_set.issuperset(orient_edges([(center, a), (center, b)]))
        )
    for neighbor_ids in neighbors(edge_set - set(used_pairs)).values():
        assert all(
            pair in edge_set or pair in used_pairs
            for pair in combinations(sorted(neighbor_ids), 2)
        )


def area_under_roc(scores, is_positive):
    """Return ROC AUC: the probability that a positive example outscores a negative one, with ties counting half."""
    counts = Counter(zip(scores, is_positive, strict=True))
    u_statistic = 0
    negatives_below = 0
    for score in sorted(set(scores)):
        u_statistic += counts[score, True] * (
            negatives_below + counts[score, False] / 2
        )
        negatives_below += counts[score, False]
    return u_statistic / (sum(is_positive) * negatives_below)
