"""Brute-force reference implementations that operate on lists of triples."""

from collections import defaultdict
from itertools import combinations, product
from math import ceil, exp, log, prod


def group_by_subject(graph):
    facts_by_subject = defaultdict(lambda: defaultdict(set))
    for subject, predicate, value in graph:
        if value is not None:
            facts_by_subject[subject][predicate].add(value)
    return {subject: dict(facts) for subject, facts in facts_by_subject.items()}


def universe(graph):
    return sorted({predicate for _, predicate, value in graph if value is not None})


def subsets(predicates, max_size=None):
    return [
        subset
        for size in range(1, (max_size or len(predicates)) + 1)
        for subset in combinations(sorted(predicates), size)
    ]


def groups(graph, properties):
    """Group subjects by value combination, taking one object per property."""
    subjects_by_values = defaultdict(set)
    for subject, facts in group_by_subject(graph).items():
        for values in product(*(facts.get(predicate, ()) for predicate in properties)):
            subjects_by_values[values].add(subject)
    return dict(subjects_by_values)


def largest_group(graph, properties):
    return max(map(len, groups(graph, properties).values()), default=0)


def exceptions(graph, properties):
    return len(
        {
            subject
            for group in groups(graph, properties).values()
            if len(group) > 1
            for subject in group
        }
    )


def support(graph, properties):
    return sum(
        facts.keys() >= set(properties) for facts in group_by_subject(graph).values()
    )


def maximal_sets(sets):
    return sorted(
        {
            candidate
            for candidate in sets
            if not any(set(candidate) < set(other) for other in sets)
        }
    )


def minimal_sets(sets):
    return sorted(
        {
            candidate
            for candidate in sets
            if not any(set(candidate) > set(other) for other in sets)
        }
    )


def non_keys(graph, n, measure=largest_group, max_size=None):
    return maximal_sets(
        [
            subset
            for subset in subsets(universe(graph), max_size)
            if measure(graph, subset) >= n
        ]
    )


def derive_minimal_keys(non_key_sets, predicates, max_size=None):
    return minimal_sets(
        [
            subset
            for subset in subsets(predicates, max_size)
            if not any(set(subset) <= set(s) for s in non_key_sets)
        ]
    )


def keys(graph, n, measure=largest_group, max_size=None):
    return minimal_sets(
        [
            subset
            for subset in subsets(universe(graph), max_size)
            if measure(graph, subset) < n
        ]
    )


def report(graph, n):
    return [("non_key", n, subset, len(subset)) for subset in non_keys(graph, n)] + [
        ("almost_key", n - 1, subset, len(subset)) for subset in keys(graph, n)
    ]


def matching_predicates(left_facts, right_facts):
    """Return the predicates for which two subjects share an object."""
    return {
        predicate
        for predicate, values in left_facts.items()
        if values & right_facts.get(predicate, set())
    }


def find_conflicts(graph, key_sets):
    return {
        pair
        for key in key_sets
        for group in groups(graph, key).values()
        for pair in combinations(sorted(group), 2)
    }


def components(edges):
    """Map each vertex to its connected component."""
    component_by_vertex = {}
    for edge in edges:
        merged = set(edge).union(
            *(component_by_vertex.get(vertex, ()) for vertex in edge)
        )
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return component_by_vertex


def find_links(graph, partner, key_sets):
    """Map each linked (subject, partner subject) pair to the keys it matches on."""
    keys_by_pair = defaultdict(set)
    for key in key_sets:
        subjects_by_values = groups(graph, key)
        for values, partner_subjects in groups(partner, key).items():
            for pair in product(subjects_by_values.get(values, ()), partner_subjects):
                keys_by_pair[pair].add(key)
    return keys_by_pair


def find_collective_links(graph, partner, key_sets):
    """Return each linked pair with the iteration in which it was first linked."""
    iteration_by_pair = {}
    while True:
        linked_subjects = defaultdict(set)
        for subject, partner_subject in iteration_by_pair:
            linked_subjects[partner_subject].add(subject)
        remapped_triples = [
            (s, p, linked_subject)
            for s, p, value in partner
            for linked_subject in linked_subjects[value]
        ]
        new_pairs = (
            find_links(graph, partner + remapped_triples, key_sets).keys()
            - iteration_by_pair.keys()
        )
        if not new_pairs:
            return [(*pair, iteration) for pair, iteration in iteration_by_pair.items()]
        iteration_by_pair.update(
            dict.fromkeys(new_pairs, max(iteration_by_pair.values(), default=0) + 1)
        )


def greedy_cover(graph, key_sets):
    facts_by_subject = group_by_subject(graph)
    coverage = {
        key: {
            subject
            for subject, facts in facts_by_subject.items()
            if facts.keys() >= set(key)
        }
        for key in key_sets
    }
    covered, selected = set(), []
    while candidates := [key for key in coverage if coverage[key] - covered]:
        best_key = min(
            candidates,
            key=lambda key: (-len(coverage[key] - covered), len(key), ",".join(key)),
        )
        gain = len(coverage[best_key] - covered)
        covered |= coverage[best_key]
        selected.append((len(selected) + 1, best_key, gain, len(covered)))
    return selected


def threshold(graph):
    """Return the suggested n, the number of distinct subject groups sharing a value, and how many are accidental duplicates."""
    facts_by_subject = group_by_subject(graph)
    subjects_by_value = defaultdict(set)
    profiles = []
    profiles_by_predicate = defaultdict(list)
    for subject, predicate, value in graph:
        if value is not None:
            subjects_by_value[predicate, value].add(subject)
    collision_groups = {
        frozenset(group) for group in subjects_by_value.values() if len(group) > 1
    }
    for group in collision_groups:
        shared_value_counts = {
            s: sum(
                len(subjects_by_value[p, v]) > 1
                for p, values in facts_by_subject[s].items()
                for v in values
            )
            for s in group
        }
        facts = facts_by_subject[min(sorted(group), key=shared_value_counts.get)]
        frequencies = {
            p: [
                len(subjects_by_value[p, v])
                for v in values
                if group <= subjects_by_value[p, v]
            ]
            for p, values in facts.items()
        }
        profiles.append((len(group), frequencies))
        for predicate in (p for p in frequencies if len(group) in frequencies[p]):
            profiles_by_predicate[predicate].append(frequencies)

    def get_match_flags(predicate, other):
        return [
            bool(frequencies[other])
            for frequencies in profiles_by_predicate[predicate]
            if other in frequencies
        ]

    predicates = universe(graph)
    descriptive_predicates = [
        p
        for p in predicates
        if any(
            2 * get_match_flags(p, q).count(False) > len(profiles_by_predicate[p])
            for q in predicates
        )
    ]
    dependencies = {
        (p, q)
        for p in descriptive_predicates
        for q in predicates
        if 2 * (sum(get_match_flags(p, q)) - 1) > len(get_match_flags(p, q))
    }
    patterns, duplicate_sizes = defaultdict(list), []
    for size, frequencies in profiles:
        ranked_predicates = sorted(
            filter(frequencies.get, frequencies),
            key=lambda p: (min(frequencies[p]), -len(profiles_by_predicate[p]), p),
        )
        independent_predicates = [
            q
            for rank, q in enumerate(ranked_predicates)
            if rank and dependencies.isdisjoint(product(ranked_predicates[:rank], [q]))
        ]
        if len(independent_predicates) >= max(
            len(frequencies) - len(ranked_predicates), 1
        ):
            probability = prod(
                (min(frequencies[q]) - 1) / (len(facts_by_subject) - 1)
                for q in independent_predicates
            ) ** (size - 1)
            patterns[
                ranked_predicates[0], len(frequencies) - len(ranked_predicates)
            ].append((size, probability))
    for (predicate, _), candidates in patterns.items():
        observed = len(candidates)
        expected = (
            sum(probability for _, probability in candidates)
            / len(candidates)
            * len(profiles_by_predicate[predicate])
        )
        tail_bound = exp(
            observed - expected + observed * log(max(expected, 1e-300) / observed)
        )
        is_overrepresented = (
            observed >= 4 * expected and tail_bound * len(patterns) < 0.05
        )
        duplicate_sizes += [
            size
            for size, probability in candidates
            if is_overrepresented or probability * len(collision_groups) < 0.05
        ]
    return (
        1 + [1, *sorted(duplicate_sizes)][ceil(0.99 * len(duplicate_sizes))],
        len(collision_groups),
        len(duplicate_sizes),
    )


def find_dependencies(graph):
    """Return (determinant, dependent, evidence count) for each minimal functional dependency."""
    facts_by_subject = group_by_subject(graph)
    dependencies = []
    for dependent in universe(graph):
        evidence = {}
        for determinant in subsets(set(universe(graph)) - {dependent}):
            subject_groups = [
                {s for s in group if dependent in facts_by_subject[s]}
                for group in groups(graph, determinant).values()
            ]
            subject_groups = [group for group in subject_groups if len(group) > 1]
            if subject_groups and all(
                set.intersection(*(facts_by_subject[s][dependent] for s in group))
                for group in subject_groups
            ):
                evidence[determinant] = len(set().union(*subject_groups))
        dependencies += [
            (determinant, dependent, evidence[determinant])
            for determinant in minimal_sets(evidence)
        ]
    return dependencies


def states(changes):
    """Map each changed triple to its latest valid change as (changed_at, change_id, present)."""
    latest = {}
    for change_id, changed_at, op, *triple in sorted(
        changes, key=lambda change: (change[1], change[0])
    ):
        if op in ("add", "delete") and triple[2] is not None:
            latest[tuple(triple)] = (changed_at, change_id, op == "add")
    return latest


def apply_changes(graph, changes):
    present = {triple: True for triple in graph if triple[2] is not None}
    present.update({triple: state[2] for triple, state in states(changes).items()})
    return [triple for triple, is_present in present.items() if is_present]
