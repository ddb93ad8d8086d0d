"""Sequential baseline algorithms for evaluating heuristic results."""

from collections import Counter, defaultdict

from tests.support.by_hand import distance_m


def louvain_modularity(routes):
    """Return the modularity achieved by sequential Louvain, which moves one node at a time."""
    edges = [edge for a, b, trips in routes for edge in ((a, b, trips), (b, a, trips))]
    total_weight = sum(weight for _, _, weight in edges)
    while True:
        graph = defaultdict(Counter)
        for source, target, weight in edges:
            graph[source][target] += weight
        labels = _move_nodes(graph, total_weight)
        if len(set(labels.values())) == len(graph):
            return sum(
                weights[node] / total_weight - (weights.total() / total_weight) ** 2
                for node, weights in graph.items()
            )
        edges = [
            (labels[source], labels[target], weight) for source, target, weight in edges
        ]


def spanning_tree_metres(points):
    """Return the length of the minimum spanning tree, a lower bound for any tour of the points."""
    distances, length = {point: distance_m(points[0], point) for point in points}, 0
    while distances:
        nearest = min(distances, key=distances.get)
        length += distances.pop(nearest)
        distances = {
            point: min(distance, distance_m(nearest, point))
            for point, distance in distances.items()
        }
    return length


def _move_nodes(graph, total_weight):
    labels = {node: node for node in graph}
    volumes = Counter({node: weights.total() for node, weights in graph.items()})
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for node in sorted(graph):
            degree, weight_by_label = graph[node].total(), Counter({labels[node]: 0})
            volumes[labels[node]] -= degree
            for neighbour in sorted(graph[node].keys() - {node}):
                weight_by_label[labels[neighbour]] += graph[node][neighbour]
            gains = {
                label: weight * total_weight - degree * volumes[label]
                for label, weight in weight_by_label.items()
            }
            labels[node] = max(gains, key=gains.get)
            volumes[labels[node]] += degree
    return labels
