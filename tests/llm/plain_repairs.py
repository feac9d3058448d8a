"""Brute-force versions of the conversation repair and of the removal of repeated passages."""

import hashlib
import heapq
import re

from tests.llm.plain import WORD

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def repaired(messages):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of one conversation of (turn, role, text)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in messages]
    rows.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.md5(m[2].encode()).hexdigest()))
    turns = {t for t, _, _ in rows if t is not None}
    seen, faults = set(), []
    for _, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    # All sequences of edits, cheapest first and then in alphabetical order.
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, left = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(2, "I", at, n, name + ":") for n, name in NAMES.items()]
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, state, left))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                steps += [(more, "K", at + 1, role[:1], f"{role}:{text}")]
                steps += [(more + 2, "R", at + 1, n, f"{name}:{text}") for n, name in NAMES.items()]
        for price, edit, to, initial, line in steps:
            if (state, initial) in FOLLOWS:
                heapq.heappush(queue, (cost + price, audit + edit, to, FOLLOWS[state, initial], (*left, line)))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(left).encode()).hexdigest(),
    )


def unrepeated(docs, window):
    """n_words, n_removed and the words left of each document of {doc_id: text}."""
    seen, out = set(), {}
    for doc_id in sorted(docs):
        words = WORD.findall(docs[doc_id] or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        out[doc_id] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    return out
