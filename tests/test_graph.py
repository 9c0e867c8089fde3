"""Graph jobs against brute-force computations over the same rows."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from encore.plans import jobs


def _session_artists(spark, folder):
    fact = jobs._fact(spark, folder)
    rows = fact.where("artist_id IS NOT NULL AND session_id IS NOT NULL").select("session_id", "artist_id").distinct()
    members = defaultdict(set)
    for r in rows.collect():
        members[r.session_id].add(r.artist_id)
    return members


def _expected_pairs(members, min_sessions=2):
    counts = defaultdict(int)
    for artists in members.values():
        for a, b in itertools.combinations(sorted(artists), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_sessions}


def test_components(spark, odd_folder):
    members = _session_artists(spark, odd_folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for artists in members.values():
        for a in artists:
            parent.setdefault(a, a)
        first = sorted(artists)[0]
        for a in artists:
            ra, rb = find(a), find(first)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.artist_id: (r.component, r.component_size) for r in jobs.artist_coplay_components(spark, odd_folder).collect()}
    assert got == expected


def test_pagerank_fixed_point(spark, odd_folder):
    transitions = jobs.song_transitions(spark, odd_folder).collect()
    nodes = sorted({(t.from_song, t.from_artist) for t in transitions} | {(t.to_song, t.to_artist) for t in transitions}, key=repr)
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for t in transitions:
        m[index[(t.to_song, t.to_artist)], index[(t.from_song, t.from_artist)]] += t.transitions
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        dangling = r[out == 0].sum()
        r_next = 0.15 / n + 0.85 * (m @ spread + dangling / n)
        if np.abs(r_next - r).max() < 1e-15:
            break
        r = r_next
    got = {(row.song, row.artist): row.score for row in jobs.song_transition_pagerank(spark, odd_folder).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for node, i in index.items():
        assert abs(got[node] - r[i]) <= 1e-4 * r[i], node
