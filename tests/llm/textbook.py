"""Per-symbol reference for prediction by partial matching (PPM), method C with exclusion."""


def symbols(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def update_counts(trie, context, symbol):
    for suffix_start in range(len(context) + 1):
        trie[context[suffix_start:]][symbol] += 1


def probability(trie, context, symbol):
    prob, excluded = 1.0, set()
    for suffix_start in range(len(context) + 1):
        counts = {
            s: n for s, n in trie[context[suffix_start:]].items() if s not in excluded
        }
        if counts:
            prob *= counts.get(symbol, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
        if symbol in counts:
            return prob
        excluded |= set(counts)
    return prob / (256 - len(excluded))
