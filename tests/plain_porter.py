"""A plain-Python Porter stemmer used only to test the Spark expression.

It walks the word the way the algorithm is usually described (a measure
over consonant/vowel runs, one step after another) and shares no code with
the library, so a mistake in the library's rule encoding shows up here.
"""

from __future__ import annotations

STEP3 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
         ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
         ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
         ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
         ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("logi", "log")]
STEP4 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
         ("ful", ""), ("ness", "")]
STEP5 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
         "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def is_consonant(w: str, i: int) -> bool:
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":
        return True if i == 0 else not is_consonant(w, i - 1)
    return True


def measure(stem: str) -> int:
    kinds = "".join("c" if is_consonant(stem, i) else "v" for i in range(len(stem)))
    runs = []
    for k in kinds:
        if not runs or runs[-1] != k:
            runs.append(k)
    s = "".join(runs)
    return s.count("vc")


def has_vowel(stem: str) -> bool:
    return any(not is_consonant(stem, i) for i in range(len(stem)))


def ends_double(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and is_consonant(w, len(w) - 1)


def ends_cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and is_consonant(w, n - 1) and not is_consonant(w, n - 2)
            and is_consonant(w, n - 3) and w[-1] not in "wxy")


def longest(w: str, suffixes):
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    w = word
    # step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # step 1b
    trimmed = False
    if w.endswith("eed"):
        if measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and has_vowel(w[:-2]):
        w, trimmed = w[:-2], True
    elif w.endswith("ing") and has_vowel(w[:-3]):
        w, trimmed = w[:-3], True
    if trimmed:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif ends_double(w):
            if w[-1] not in "lsz":
                w = w[:-1]
        elif measure(w) == 1 and ends_cvc(w):
            w += "e"
    # step 2
    if w.endswith("y") and has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # steps 3 and 4
    for rules in (STEP3, STEP4):
        table = dict(rules)
        s = longest(w, table)
        if s is not None and measure(w[:-len(s)]) > 0:
            w = w[:-len(s)] + table[s]
    # step 5
    s = longest(w, STEP5)
    if s is not None:
        st = w[:-len(s)]
        if measure(st) > 1 and (s != "ion" or st[-1:] in ("s", "t")):
            w = st
    # step 6
    if w.endswith("e"):
        m = measure(w)
        if m > 1 or (m == 1 and not ends_cvc(w[:-1])):
            w = w[:-1]
    if w.endswith("l") and ends_double(w) and measure(w) > 1:
        w = w[:-1]
    return w
