"""Brute-force reference implementation of the matching rules, comparing all pairs in Python."""

import random


def tokens(name):
    return [] if name is None else name.lower().split(" ")


def score(left, right):
    """Return the match score of two (last, first) names, or None if not a candidate pair."""
    overlaps = [len(set(tokens(a)) & set(tokens(b))) for a, b in zip(left, right)]
    if not any(overlaps):
        return None
    last, first = (
        n / len(tokens(a)) if tokens(a) else None for n, a in zip(overlaps, left)
    )
    if 1 in (last, first):
        return 100 if last == first else 90 if last == 1 else 85
    if None in (last, first):
        return 50
    weighted = last * 0.6 + first * 0.4
    return (
        80
        if weighted >= 0.9
        else 70 if weighted >= 0.7 else 60 if weighted >= 0.5 else 50
    )


def scored_pairs(left, right):
    """Return the (left id, right id, score) candidate pairs for two lists of (id, last, first)."""
    pairs = ((a[0], b[0], score(a[1:], b[1:])) for a in left for b in right)
    return [pair for pair in pairs if pair[2]]


def best_pairs_by_side(pairs, side):
    """Return the highest-scoring pair for each id on side 0 (left) or 1 (right)."""
    best = {}
    for pair in sorted(pairs, key=lambda pair: (-pair[2], pair[1 - side])):
        best.setdefault(pair[side], pair)
    return list(best.values())


def links(pairs):
    return best_pairs_by_side(best_pairs_by_side(pairs, 0), 1)


def unmatched_pairs(pairs, matched):
    left_ids = {link[0] for link in matched}
    right_ids = {link[1] for link in matched}
    return [
        pair for pair in pairs if pair[0] not in left_ids and pair[1] not in right_ids
    ]


def max_total_score(pairs):
    """Return the score of a maximum-weight bipartite matching, using max-gain augmenting paths."""
    matching, total = set(), 0
    while True:
        matched_right = {link[1] for link in matching}
        unmatched_left = {pair[0] for pair in pairs} - {link[0] for link in matching}
        paths = {(0, left): (0, frozenset()) for left in unmatched_left}
        improved = True
        while improved:
            improved = False
            for pair in pairs:
                start = (0, pair[0])
                end = (1, pair[1])
                gain = pair[2]
                if pair in matching:
                    start, end, gain = end, start, -gain
                if start in paths and (
                    end not in paths or paths[start][0] + gain > paths[end][0]
                ):
                    paths[end] = paths[start][0] + gain, paths[start][1] | {pair}
                    improved = True
        augmenting_paths = [
            path
            for (side, node), path in paths.items()
            if side == 1 and node not in matched_right
        ]
        gain, path_edges = max(
            augmenting_paths, key=lambda path: path[0], default=(0, None)
        )
        if gain <= 0:
            return total
        matching, total = matching ^ path_edges, total + gain


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(previous[j] + (a != b), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def random_people(prefix, count, seed, vocabulary="a b c d e f G g "):
    """Generate people from a small name vocabulary, so ties and long shared names are common."""
    rng = random.Random(seed)

    def random_name():
        num_words = rng.choice([0, 1, 1, 1, 1, 2, 2, 3, 5])
        return (
            " ".join(rng.choices(vocabulary.split(" "), k=num_words))
            if num_words
            else None
        )

    names = [(random_name(), random_name()) for _ in range(count)]
    skewed_names = [
        names[0] if rng.random() < 0.2 else rng.choice(names) for _ in range(count)
    ]
    return [(f"{prefix}{i}", *name) for i, name in enumerate(skewed_names)]
