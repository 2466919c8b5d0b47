"""Brute-force reference implementations of several LLM data operators."""

import re
from collections import Counter, defaultdict
from functools import reduce
from hashlib import sha256
from itertools import accumulate, batched, combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text, size):
    words = lowercase_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicates(texts, shingle_size):
    """Compare all pairs in a dict of texts and return (id, n_shingles, component_id, kept)."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b))
        if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    ]
    roots = connected_components(texts, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    ]


def kd_tree_shards(values, weights, num_shards):
    """Map each point to a shard. `values` and `weights` are keyed by the tie-breaking hash."""
    ranks = [
        {v: n for n, v in enumerate(sorted(set(axis)))}
        for axis in zip(*values.values())
    ]
    uncapped = sorted(weights.values())
    while uncapped[-1] > (
        weight_cap := -(-sum(uncapped) // (num_shards - len(weights) + len(uncapped)))
    ):
        uncapped.pop()

    def axis_spread(points, axis):
        point_ranks = [ranks[axis][values[point][axis]] for point in points]
        return (max(point_ranks) - min(point_ranks)) / max(
            len(ranks[axis]) - 1, 1
        ), axis

    def split(points, first_shard, leaves):
        if leaves == 1 or not points:
            return dict.fromkeys(points, first_shard)
        _, axis = max(axis_spread(points, axis) for axis in range(len(ranks)))
        points = sorted(points, key=lambda point: (values[point][axis], point))
        sizes = [min(weights[point], weight_cap) for point in points]
        half = leaves // 2
        target_weight = sum(sizes) * half // leaves
        cut = sum(
            end - size / 2 <= target_weight
            for end, size in zip(accumulate(sizes), sizes)
        )
        return split(points[:cut], first_shard, half) | split(
            points[cut:], first_shard + half, leaves - half
        )

    return split(list(values), 0, num_shards)


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def merkle_leaf(fields):
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def merkle_tree(nodes, arity):
    """Return the root hash and each node's proof, as (left, right) sibling hashes per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, arity) for pos in positions)
        ):
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def merkle_proofs(rows, arity=8):
    """Return (id, leaf, subroot, root, proof) tuples in leaf order.

    Each input row is (doc_id, source, lang, n_chars, text).
    """
    groups = defaultdict(list)
    for row in rows:
        language = (row[2] is not None, (row[2] or "").encode())
        groups[language].append((row[0] is not None, row[0], merkle_leaf(row)))
    sorted_groups = [sorted(groups[language]) for language in sorted(groups)]
    subtrees = [
        merkle_tree([leaf for *_, leaf in group], arity) for group in sorted_groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def compute_root_from_proof(leaf, proof):
    return reduce(lambda node, step: digest(step[0], node, step[1]), proof, leaf)


def known_spans(text):
    """Return (kind, start, end) for each valid email, IP, card or phone match, using naive regexes."""

    def is_card(match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def token_links(text, byte_bpe, piece_model):
    """Align one text with the reference tokenizers and return (sizes, groups, linked id pairs)."""

    def piece_bytes(token_id):
        piece = piece_model.id_to_piece(token_id)
        is_byte = piece_model.is_byte(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    b_ids = piece_model.encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return (0, 0, 0), "", []
    a_ids = byte_bpe.encode(f" {text}", add_special_tokens=False).ids
    byte_to_a = [
        n for n, token_id in enumerate(a_ids) for _ in byte_bpe.id_to_token(token_id)
    ]
    byte_to_b = [n for n, token_id in enumerate(b_ids) for _ in piece_bytes(token_id)]
    links = sorted(set(zip(byte_to_a, byte_to_b, strict=True)))
    groups = []
    for a_pos, b_pos in links:
        if not groups or a_pos not in groups[-1][0] and b_pos not in groups[-1][1]:
            groups.append(({}, {}))
        groups[-1][0][a_pos], groups[-1][1][b_pos] = str(a_ids[a_pos]), str(
            b_ids[b_pos]
        )
    serialized = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return (
        (len(a_ids), len(b_ids), len(groups)),
        serialized,
        [(a_ids[i], b_ids[j]) for i, j in links],
    )


def token_alignment(texts, byte_bpe, piece_model):
    """Return six metrics and the groups per text, plus all (a_id, b_id, count, is_best) links."""
    aligned = [token_links(text, byte_bpe, piece_model) for text in texts]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    is_best = {link: count == max_counts[link[1]] for link, count in counts.items()}
    rows = [
        (
            *sizes,
            len(links),
            sum(map(is_best.get, links)),
            sum(map(counts.get, links)),
            groups,
        )
        for sizes, groups, links in aligned
    ]
    return rows, [(*link, count, is_best[link]) for link, count in counts.items()]
