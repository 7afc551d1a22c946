"""Reference graph diff that matches connected components by pairwise isomorphism checks."""

from __future__ import annotations

from collections import Counter, defaultdict


def diff_components(before: set, after: set) -> list[tuple]:
    unmatched, changes = defaultdict(list), Counter()
    for component in _connected_components(before):
        unmatched[_mask_blank_labels(component)].append(component)
    for component in _connected_components(after):
        candidates = unmatched[_mask_blank_labels(component)]
        if matched := next(
            (
                candidate
                for candidate in candidates
                if _are_isomorphic(candidate, component, {})
            ),
            None,
        ):
            candidates.remove(matched)
        else:
            changes.update(
                ("added", *triple) for triple in _mask_blank_labels(component)
            )
    for masked_triples, components in unmatched.items():
        changes.update(
            ("removed", *triple) for triple in masked_triples * len(components)
        )
    return [(*row, n) for row, n in changes.items()]


def _blank_nodes(triple: tuple) -> list[str]:
    return [triple[0]] * triple[0].startswith("_:") + [triple[2]] * (
        triple[3] == "bnode"
    )


def _connected_components(graph: set) -> list[frozenset]:
    ground_components, by_node = [], {}
    for triple in graph:
        component = frozenset([triple]).union(
            *(by_node.get(n, ()) for n in _blank_nodes(triple))
        )
        by_node |= {
            node: component for member in component for node in _blank_nodes(member)
        }
        ground_components += [component] * (not _blank_nodes(triple))
    return [*ground_components, *set(by_node.values())]


def _relabel_blank_nodes(triple: tuple, relabel) -> tuple:
    s, p, o, kind, *rest = triple
    return (
        relabel(s) if s.startswith("_:") else s,
        p,
        relabel(o) if kind == "bnode" else o,
        kind,
        *rest,
    )


def _mask_blank_labels(component: frozenset) -> tuple:
    return tuple(
        sorted(_relabel_blank_nodes(triple, lambda _: "_:") for triple in component)
    )


def _are_isomorphic(left: frozenset, right: frozenset, colors: dict) -> bool:
    """Check isomorphism by color refinement, backtracking over node pairings to break ties."""
    n_colors = None
    while n_colors != (n_colors := len(set(colors.values()))):
        neighborhoods, color_ids = defaultdict(list), {}
        for side, component in enumerate((left, right)):
            for triple in component:
                colored_triple = _relabel_blank_nodes(
                    triple, lambda node: f"_:{colors.get((side, node))}"
                )
                for node in _blank_nodes(triple):
                    neighborhoods[side, node].append(
                        (triple[0] == node, triple[2] == node, colored_triple)
                    )
        colors = {
            n: color_ids.setdefault(str(sorted(neighborhoods[n])), len(color_ids))
            for n in neighborhoods
        }
    members = defaultdict(list)
    for (side, node), color in colors.items():
        members[side, color].append((side, node))
    if any(
        len(members[0, color]) != len(members[1, color]) for color in colors.values()
    ):
        return False
    for color in (color for color in colors.values() if len(members[0, color]) > 1):
        candidate_pairs = (
            {members[0, color][0]: -1, other: -1} for other in members[1, color]
        )
        return any(
            _are_isomorphic(left, right, colors | pair) for pair in candidate_pairs
        )
    return {
        _relabel_blank_nodes(t, lambda node: members[1, colors[0, node]][0][1])
        for t in left
    } == right
