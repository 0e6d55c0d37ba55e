"""Plain-Python versions of the queries, written straight from their definitions, for comparison.

They load whole tables into memory, which is fine for the small test folders they run on.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

from matchlake.schemas import FACT_COLUMN_NAMES, FEAT_COLUMNS, OBJECTIVE_COLUMNS, PARTICIPANT_FIELDS


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def key(name, tag):
    if name is None or tag is None:
        return None
    return (name + "#" + tag).upper()


def load_json(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def documents(tables_dir: str) -> dict[str, dict]:
    """Per requested matchId: the earliest-fetched status-200 JSON object (ties: smallest body)."""
    best: dict[str, tuple] = {}
    for r in rows(tables_dir, "match_response"):
        if r["status"] != 200:
            continue
        doc = load_json(r["body"])
        if not isinstance(doc, dict):
            continue
        rank = (r["fetched_at"], r["body"])
        if r["matchId"] not in best or rank < best[r["matchId"]][0]:
            best[r["matchId"]] = (rank, doc, r)
    return {m: {"doc": v[1], "row": v[2]} for m, v in best.items()}


def _get(obj, *path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(obj, list) or step >= len(obj):
                return None
            obj = obj[step]
        else:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(step)
    return obj


def patch(version):
    if version is None:
        return None
    parts = version.split(".")
    return version if len(parts) < 3 else ".".join(parts[:2])


def team_values(doc, p) -> dict:
    index = 1 if p.get("teamId") == 200 else 0
    team = _get(doc, "info", "teams", index)
    out = {}
    feats = _get(team, "feats")
    for col, name in FEAT_COLUMNS:
        out[col] = -1 if feats is None else _get(feats, name, "featState")
    atakhan = _get(team, "objectives", "atakhan", "kills")
    for col, name in OBJECTIVE_COLUMNS:
        out[col] = 0 if atakhan is None else _get(team, "objectives", name, "kills")
    out["team_index"] = index
    return out


def runes(p) -> dict:
    perks = p.get("perks")
    return {
        "runeStatOffense": _get(perks, "statPerks", "offense"),
        "runeStatFlex": _get(perks, "statPerks", "flex"),
        "runeStatDefense": _get(perks, "statPerks", "defense"),
        "runeStylePrimary": _get(perks, "styles", 0, "style"),
        "runeStylePrimaryFirst": _get(perks, "styles", 0, "selections", 0, "perk"),
        "runeStylePrimarySecond": _get(perks, "styles", 0, "selections", 1, "perk"),
        "runeStylePrimaryThird": _get(perks, "styles", 0, "selections", 2, "perk"),
        "runeStylePrimaryFourth": _get(perks, "styles", 0, "selections", 3, "perk"),
        "runeStyleSecondary": _get(perks, "styles", 1, "style"),
        "runeStyleSecondaryFirst": _get(perks, "styles", 1, "selections", 0, "perk"),
        "runeStyleSecondarySecond": _get(perks, "styles", 1, "selections", 1, "perk"),
    }


def fact_row(match_id, doc, p) -> tuple:
    values = {"matchId": match_id, "gameDuration": _get(doc, "info", "gameDuration"),
              "gameVersion": patch(_get(doc, "info", "gameVersion"))}
    for name, _ in PARTICIPANT_FIELDS:
        value = p.get(name)
        if name == "longestTimeSpentLiving" and value is not None:
            value = int(value)
        values[name] = value
    values.update(runes(p))
    values.update(team_values(doc, p))
    return tuple(values[c] for c in FACT_COLUMN_NAMES)


def participants(doc) -> list:
    parts = _get(doc, "info", "participants")
    return parts if isinstance(parts, list) else []


def pending(tables_dir: str) -> list[tuple]:
    done = {(f["puuid"], f["matchId"]) for f in rows(tables_dir, "match_fact")}
    return [(m["puuid"], m["matchId"]) for m in rows(tables_dir, "match_id")
            if (m["puuid"], m["matchId"]) not in done]


def facts_for(pairs, docs) -> list[tuple]:
    out = []
    for puuid, match_id in pairs:
        if match_id not in docs:
            continue
        doc = docs[match_id]["doc"]
        for p in participants(doc):
            if puuid is not None and p.get("puuid") == puuid:
                out.append(fact_row(match_id, doc, p))
    return out


def teammates(docs) -> dict:
    games: dict[tuple, list] = defaultdict(list)
    for match_id, entry in docs.items():
        parts = participants(entry["doc"])
        pair_won: dict[tuple, bool] = {}
        teams = {p.get("teamId") for p in parts if p.get("teamId") is not None and p.get("puuid") is not None}
        for t in teams:
            members = sorted({p["puuid"] for p in parts if p.get("teamId") == t and p.get("puuid") is not None})
            won = any(p.get("win") is True for p in parts if p.get("teamId") == t)
            for i, a in enumerate(members):
                for b in members[i + 1:]:
                    pair_won[(a, b)] = pair_won.get((a, b), False) or won
        for pair, won in pair_won.items():
            games[pair].append(won)
    return {pair: (len(w), sum(w)) for pair, w in games.items() if len(w) >= 2}


def lane_rows(docs) -> dict:
    out: dict[tuple, list] = defaultdict(list)
    for entry in docs.values():
        parts = participants(entry["doc"])
        positions = {p.get("teamPosition") for p in parts if p.get("teamPosition")}
        for pos in positions:
            blue = [p for p in parts if p.get("teamId") == 100 and p.get("teamPosition") == pos]
            red = [p for p in parts if p.get("teamId") == 200 and p.get("teamPosition") == pos]
            if len(blue) != 1 or len(red) != 1:
                continue
            for me, other in ((blue[0], red[0]), (red[0], blue[0])):
                if me.get("championName") is None or other.get("championName") is None:
                    continue
                out[(pos, me["championName"], other["championName"])].append(me.get("win") is True)
    return {k: (len(v), sum(v)) for k, v in out.items()}


def components(docs) -> dict:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for entry in docs.values():
        ids = [p.get("puuid") for p in participants(entry["doc"]) if p.get("puuid") is not None]
        for x in ids:
            parent.setdefault(x, x)
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list] = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for x in members:
            out[x] = (smallest, len(members))
    return out
