"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import batched, groupby

from yearbook.llm.manifest import FIELDS


def hash_texts(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(doc):
    return hash_texts(
        *(
            "-" if doc[name] is None else f"{len(str(doc[name]).encode())}:{doc[name]}"
            for name in FIELDS
        )
    )


def reference_manifest(docs, fan_out=8):
    """Return (doc_id, leaf, subroot, root, proof) rows, where each proof is a list of (position, siblings) pairs."""

    def language_key(doc):
        return doc["lang"] is not None, (doc["lang"] or "").encode()

    docs = sorted(
        docs,
        key=lambda doc: (
            language_key(doc),
            doc["doc_id"] is not None,
            doc["doc_id"] or 0,
            plain_leaf(doc),
        ),
    )
    groups = [list(group) for _, group in groupby(docs, language_key)]
    trees = [
        _build_merkle_tree(list(map(plain_leaf, group)), fan_out) for group in groups
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (doc["doc_id"], plain_leaf(doc), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for doc, proof in zip(group, proofs)
    ]


def _build_merkle_tree(nodes, fan_out):
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = list(batched(nodes, fan_out))
    root, proofs = _build_merkle_tree([hash_texts(*group) for group in groups], fan_out)
    return root, [
        [(i, [*group[:i], *group[i + 1 :]]), *proof]
        for group, proof in zip(groups, proofs)
        for i in range(len(group))
    ]
