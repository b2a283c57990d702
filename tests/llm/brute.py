"""Plain, slow versions of the text operators, one text at a time, to compare results with."""

import hashlib
import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def contaminated(texts, items, window=10):
    """(words, words hit, ids of items found) of each text."""
    out = []
    for text in map(words, texts):
        hit, found = set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for at in range(len(text) - size + 1):
                    if text[at] == item[i] and text[at:at + size] == item[i:i + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item_id))
        out.append((len(text), len(hit), sorted(found)))
    return out


def without_repeated_lines(texts, size=5):
    """Texts without the lines whose shingle sets have a Jaccard similarity of 0.8 or more with an earlier line's."""
    earlier, out = [], []
    for text in texts:
        kept = []
        for line in text.split("\n") if text is not None else []:
            found = re.findall(r"[^\x20\x09-\x0D]+", line.translate(LOWER))
            tokens = {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
            if not any(5 * len(tokens & e) >= 4 * len(tokens | e) for e in earlier if tokens):
                kept.append(line)
            earlier.append(tokens)
        out.append(None if text is None else "\n".join(kept))
    return out


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[0::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def personal(text):
    """kind:start:end of e-mail and IP addresses, card and phone numbers."""
    count = lambda m: sum(c.isdigit() for c in m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= count(m) <= 19 and luhn(m)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, good in kinds
            for m in re.finditer(pattern, text or "") if good(m[0])]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def address(url):
    """Host and path of a URL."""
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match(r"[^?#]*", rest[len(host):])[0]


def site_rule(url, rules):
    """Longest fitting rule and its verdict."""
    host, path = address(url)
    fits = []
    for verdict, rule in rules:
        site, start = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return max(fits, default=(0, None, None))[1:]
