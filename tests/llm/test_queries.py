"""The registered text queries against plain Python over whole tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from keelson.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@pytest.fixture()
def root(data_root, folder):
    return f"{data_root}/{folder}"


def table(spark, root, name):
    return [row.asDict() for row in spark.read.parquet(f"{root}/{name}.parquet").collect()]


def same_rows(found, wanted):
    """Equal rows, repeated ones included; ``wanted`` holds tuples in the order of its columns."""
    assert Counter(tuple(row) for row in found) == Counter(wanted)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


@FOLDERS
def test_personal_data(spark, root):
    wanted = []
    for doc in table(spark, root, "documents"):
        spans = [(m.start(), place, kind, m.end()) for place, (kind, (pattern, valid)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, doc["text"] or "") if valid(m[0])]
        counts = Counter(kind for _, _, kind, _ in spans)
        base = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        wanted.append((doc["doc_id"], *(counts[kind] for kind in KINDS), sha(base)))
    found = queries.personal_data_spans(spark, root)
    same_rows(found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect(), wanted)


@FOLDERS
def test_exact_duplicates(spark, root):
    docs, groups = table(spark, root, "documents"), defaultdict(list)
    for doc in docs:
        doc["plain"] = re.sub(r"[\x20\x09-\x0D]", "", doc["text"] or "")
        groups[doc["plain"]].append((-len(doc["text"] or ""), doc["doc_id"]))
    wanted = []
    for doc in docs:
        keep = min(groups[doc["plain"]])[1]
        wanted.append((doc["doc_id"], keep, len(groups[doc["plain"]]), doc["doc_id"] == keep, sha(doc["plain"])))
    same_rows(queries.exact_duplicates(spark, root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect(), wanted)


def fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], dtype=np.uint64)
    return sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


@FOLDERS
def test_near_duplicates(spark, root):
    docs = table(spark, root, "documents")
    prints = np.array([fingerprint(doc["text"]) for doc in docs], dtype=np.uint64)
    component = np.array([doc["doc_id"] for doc in docs])
    linked = [np.flatnonzero(np.bitwise_count(prints ^ own) <= 4) for own in prints]
    while True:
        lower = np.array([component[near].min() for near in linked])
        if (lower == component).all():
            break
        component = lower
    wanted = [(doc["doc_id"], f"{int(own):016x}", int(c)) for doc, own, c in zip(docs, prints, component)]
    same_rows(queries.near_duplicates(spark, root).select("doc_id", "fingerprint", "component_id").collect(), wanted)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_repeated_text(spark, root):
    seen, wanted = set(), []
    for doc in sorted(table(spark, root, "documents"), key=lambda d: d["doc_id"]):
        data = (doc["text"] or "").encode()
        gone, end = np.zeros(len(data) + 1, dtype=np.int8), 0
        for at in range(len(data) - 99):
            window = hash(data[at:at + 100])
            if window in seen:
                gone[max(at, end):at + 100] = 1
                end = at + 100
            seen.add(window)
        kept = np.frombuffer(data, dtype=np.uint8)[gone[:-1] == 0].tobytes()
        runs = int((np.diff(gone, prepend=0) == 1).sum())
        wanted.append((doc["doc_id"], len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    found = queries.repeated_text(spark, root).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    same_rows(found.collect(), wanted)


@FOLDERS
def test_source_mix(spark, root):
    docs = table(spark, root, "documents")
    sizes, sources = defaultdict(list), {}
    for doc in docs:
        sizes[doc["source"]].append(len(WORD.findall(doc["text"] or "")))
        sources[doc["doc_id"]] = doc["source"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    found = queries.source_mix(spark, root).collect()
    same_rows([(r["doc_id"], r["size"], r["source_size"]) for r in found],
              [(d["doc_id"], len(WORD.findall(d["text"] or "")), sum(sizes[d["source"]])) for d in docs])
    target, taken = {}, Counter()
    for row in found:
        assert row["taken"] <= 3 * row["size"]
        target[sources[row["doc_id"]]] = row["target"]
        taken[sources[row["doc_id"]]] += row["taken"]
    assert abs(sum(target.values()) - sum(map(sum, sizes.values()))) < 1
    level = max(target[s] / weight[s] for s in order)
    for source in order:
        assert abs(target[source] - min(3 * sum(sizes[source]), level * weight[source])) < 1
        assert abs(taken[source] - target[source]) <= max(sizes[source])


@FOLDERS
def test_shards(spark, root):
    docs = table(spark, root, "documents")
    found = queries.shards(spark, root).collect()
    same_rows([(r["doc_id"], r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in found],
              [(d["doc_id"], len((d["text"] or "").encode()) + 16, zlib.crc32((d["text"] or "").encode()), "bytes", None) for d in docs])
    slots, loads, places = defaultdict(list), Counter(), defaultdict(set)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        loads[row["shard"]] += row["size"]
        places[row["size"], row["text_crc32"]].add(row["shard"])
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    even = sum(loads.values()) / 40
    assert all(abs(load - even) <= 0.02 * even for load in loads.values())
    copies = Counter((r["size"], r["text_crc32"]) for r in found)
    assert all(len(shards) == 1 for text, shards in places.items() if text[0] * copies[text] < even / 2)


@FOLDERS
def test_rendered_conversations(spark, root):
    chats = defaultdict(set)
    for turn in table(spark, root, "conversations"):
        if turn["conv_id"] is not None:
            place = (turn["turn"] is not None, turn["turn"] or 0)
            chats[turn["conv_id"]].add((place, turn["role"] or "", turn["text"] or ""))
    logs = {chat: tuple(turn[1:] for turn in sorted(turns)) for chat, turns in chats.items()}
    begun = {log[:k] for log in logs.values() for k in range(1, len(log))}
    first = {}
    for chat in sorted(logs):
        first.setdefault(logs[chat], chat)
    wanted = [(chat, 0, len(log), "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in log))
              for log, chat in first.items() if log not in begun]
    same_rows(queries.rendered_conversations(spark, root).select("conv_id", "part", "n_turns", "rendered").collect(), wanted)
