"""Lexicon search that tolerates misspellings.

The terms form a trie.  A Levenshtein automaton walks it together with the
word: its states are (trie node, edits so far) pairs, and sets of them are
turned into single states the first time a word needs them, so later words pay
one table lookup per letter.  An edit inserts, drops or replaces a letter or
swaps two neighbours, anywhere in a word.  Only the last letter of a word
beginning cannot be replaced: any letter may follow a beginning, so that would
search for a shorter one.
"""

PREFIX = "*"


def allowed_edits(term: str) -> int:
    """Edits a term tolerates: none under five letters, two from twelve."""
    return 0 if len(term) < 5 else 1 if len(term) < 12 else 2


class FuzzyLexicon:
    """Terms to find; one that ends in ``*`` matches every word that begins with it."""

    def __init__(self, terms: list[str]):
        self.children, self.ends, self.most = [{}], [[]], [0]
        for term in sorted(set(terms)):
            stem, begins = term.removesuffix(PREFIX), term.endswith(PREFIX)
            allowed = allowed_edits(stem)
            node = 0
            self.most[0] = max(self.most[0], allowed)
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], allowed)
            self.ends[node].append((term, begins, allowed))
        self.known, self.sets, self.next, self.whole, self.begun = {}, [], [], [], []
        self._state({(0, 0, "")})

    def find(self, word: str) -> tuple[int, str] | None:
        """Edits and term of the closest match of ``word``."""
        state, best = 0, None
        for letter in word:
            after = self.next[state].get(letter)
            if after is None:
                after = self.next[state][letter] = self._state(self._step(state, letter))
            state = after
            if self.begun[state] and (best is None or self.begun[state] < best):
                best = self.begun[state]
            if not self.sets[state]:
                return best
        return min((found for found in (best, self.whole[state]) if found), default=None)

    def _state(self, pairs: set) -> int:
        pairs = frozenset(pairs)
        if pairs not in self.known:
            self.known[pairs] = len(self.next)
            self.sets.append(pairs)
            self.next.append({})
            begun, whole = [], []
            for node, edits, waiting in pairs:
                if waiting in ("", PREFIX):
                    found = begun if waiting else whole
                    found += [(edits, term) for term, begins, allowed in self.ends[node] if begins == bool(waiting) and edits <= allowed]
                for child in () if waiting else self.children[node].values():
                    whole += [(edits + 1, term) for term, begins, allowed in self.ends[child] if not begins and edits < allowed]
            self.begun.append(min(begun, default=None))
            self.whole.append(min(whole, default=None))
        return self.known[pairs]

    def _step(self, state: int, letter: str) -> set:
        # Nodes whose own letter the word has; only there can a beginning end, which PREFIX marks.
        out, right = set(), set()
        for node, edits, waiting in self.sets[state]:
            if waiting:
                if letter == waiting:
                    right.add((node, edits))
                continue
            if letter in self.children[node]:
                right.add((self.children[node][letter], edits))
            if edits >= self.most[node]:
                continue
            out.add((node, edits + 1, ""))
            for skipped, child in self.children[node].items():
                out.add((child, edits + 1, ""))
                if letter in self.children[child]:
                    right.add((self.children[child][letter], edits + 1))
                    out.add((self.children[child][letter], edits + 1, skipped))
        out |= {(node, edits, "") for node, edits in right}
        out |= {(node, edits, PREFIX) for node, edits in right if any(begins for _, begins, _ in self.ends[node])}
        return {(node, edits, waiting) for node, edits, waiting in out if edits <= self.most[node]}
