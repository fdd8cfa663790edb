"""Pure Python reference implementation of Merkle trees, built level by level."""

import hashlib
from collections import defaultdict


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_tree_levels(leaves):
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append([digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)])
    return levels


def build_proof(levels, index):
    proof = []
    for nodes in levels[:-1]:
        proof.append(
            (nodes[index - 1], "")
            if index % 2
            else ("", "".join(nodes[index + 1 : index + 2]))
        )
        index //= 2
    return proof


def compute_root_from_proof(node_hash, proof):
    for left_sibling, right_sibling in proof:
        node_hash = digest(left_sibling, node_hash, right_sibling)
    return node_hash


def build_rows_with_proofs(rows):
    """Return each ``documents`` row with its leaf hash, language subtree root, tree root and inclusion proof."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            hash_leaf(row),
        ),
    ):
        rows_by_lang[row[2]].append(row)
    subtrees = [
        build_tree_levels([hash_leaf(row) for row in group])
        for group in rows_by_lang.values()
    ]
    top_tree = build_tree_levels([levels[-1][0] for levels in subtrees])
    return [
        (
            row,
            levels[0][leaf_index],
            levels[-1][0],
            top_tree[-1][0],
            build_proof(levels, leaf_index) + build_proof(top_tree, subtree_index),
        )
        for subtree_index, (group, levels) in enumerate(
            zip(rows_by_lang.values(), subtrees)
        )
        for leaf_index, row in enumerate(group)
    ]
