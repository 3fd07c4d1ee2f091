"""Reference implementation of the conversation repair rules, without lookup tables, banding or chunking."""

import hashlib
from itertools import pairwise

# Transitions for the grammar `(s?(ua)+)?`: previous role initial -> allowed next initials.
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def reference_report(conv_id, rows):
    """Return the expected report row for a conversation's (turn, role, text) rows."""
    rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        ),
    )
    messages = [(role, text) for _, role, text in rows]
    faults = [
        _detect_fault(text, messages.index((role, text)) < i)
        for i, (role, text) in enumerate(messages)
    ]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    cost, audit, turns = find_min_cost_repair(messages, faults)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
    return (
        conv_id,
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        audit,
        digest,
    )


def find_min_cost_repair(messages, faults):
    """Return the minimum-cost (cost, audit, turns), working backwards and trying each edit for each previous role."""
    best = _apply_insertions({"": (0, "", ()), "a": (0, "", ())})
    for (role, text), fault in reversed(list(zip(messages, faults))):
        candidates = {
            state: [_prepend_edit(3, "D", [], best[state])]
            for state in ROLE_TRANSITIONS
        }
        for state, next_states in ROLE_TRANSITIONS.items():
            for next_state in next_states if fault in (None, "truncated") else "":
                if role[:1] == next_state:
                    candidates[state].append(
                        _prepend_edit(
                            bool(fault), "K", [(role, text)], best[next_state]
                        )
                    )
                if next_state in ROLE_NAMES:
                    candidates[state].append(
                        _prepend_edit(
                            2 + bool(fault),
                            "R",
                            [(ROLE_NAMES[next_state], text)],
                            best[next_state],
                        )
                    )
        best = _apply_insertions(
            {state: min(repairs) for state, repairs in candidates.items()}
        )
    return best[""]


def _detect_fault(text, is_duplicate):
    trimmed = text.rstrip(" \t\n\v\f\r")
    return (
        "blank"
        if not trimmed
        else (
            "duplicate"
            if is_duplicate
            else None if trimmed[-1] in ".!?" else "truncated"
        )
    )


def _apply_insertions(best):
    for _ in ROLE_TRANSITIONS:
        for state, next_states in ROLE_TRANSITIONS.items():
            if next_states[-1] in best:
                candidate = _prepend_edit(
                    2, "I", [(ROLE_NAMES[next_states[-1]], "")], best[next_states[-1]]
                )
                best[state] = min(candidate, best.get(state, candidate))
    return best


def _prepend_edit(cost, edit, turns, suffix):
    return cost + suffix[0], edit + suffix[1], (*turns, *suffix[2])
