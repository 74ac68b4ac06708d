"""A plain-Python, one-text-at-a-time version of the scoring rules, for tests only.

It follows the rules as written in ``civicmood.operators.sentiment`` with
ordinary loops, so the DataFrame version can be checked against it row by row.
"""

from __future__ import annotations

import math
import re
import string

from civicmood.operators.sentiment import DEFAULT_RULES as R

BOOST = {w: R.booster_step for w in R.boosters_up} | {w: -R.booster_step for w in R.boosters_down}
NEG = set(R.negations)


def _pyround(x: float, d: int) -> float:
    return round(x, d) + 0.0


def _strip_punc(tok: str) -> str:
    s = tok.strip(string.punctuation)
    return tok if len(s) <= 2 else s


def _negated(w: str) -> bool:
    return w in NEG or "n't" in w


def polarity(text: str, lexicon: dict) -> dict:
    words = [_strip_punc(t) for t in text.split()]
    low = [w.lower() for w in words]
    caps = sum(1 for w in words if w.isupper())
    cap_diff = 0 < caps < len(words)
    sentiments = []
    for i, w in enumerate(low):
        v = 0.0
        if w in BOOST or (w == "kind" and i + 1 < len(low) and low[i + 1] == "of") or w not in lexicon:
            sentiments.append(0.0)
            continue
        v = lexicon[w]
        if w == "no" and i + 1 < len(low) and low[i + 1] in lexicon:
            v = 0.0
        if (i > 0 and low[i - 1] == "no") or (i > 1 and low[i - 2] == "no") or \
                (i > 2 and low[i - 3] == "no" and low[i - 1] in ("or", "nor")):
            v = lexicon[w] * R.negation_scalar
        if words[i].isupper() and cap_diff:
            v = v + R.caps_step if v > 0 else v - R.caps_step
        for k in range(3):
            if i > k and low[i - k - 1] not in lexicon:
                p = low[i - k - 1]
                s = 0.0
                if p in BOOST:
                    s = BOOST[p]
                    if v < 0:
                        s = -s
                    if words[i - k - 1].isupper() and cap_diff:
                        s = s + R.caps_step if v > 0 else s - R.caps_step
                if k:
                    s = s * R.distance_damping[k]
                v = v + s
                if k == 0 and _negated(low[i - 1]):
                    v = v * R.negation_scalar
                elif k == 1:
                    if low[i - 2] == "never" and low[i - 1] in ("so", "this"):
                        v = v * R.never_so
                    elif low[i - 2] == "without" and low[i - 1] == "doubt":
                        pass
                    elif _negated(low[i - 2]):
                        v = v * R.negation_scalar
                elif k == 2:
                    if (low[i - 3] == "never" and low[i - 2] in ("so", "this")) or low[i - 1] in ("so", "this"):
                        v = v * R.never_so
                    elif low[i - 3] == "without" and (low[i - 2] == "doubt" or low[i - 1] == "doubt"):
                        pass
                    elif _negated(low[i - 3]):
                        v = v * R.negation_scalar
        if i > 1 and low[i - 1] not in lexicon and low[i - 1] == "least":
            if low[i - 2] not in ("at", "very"):
                v = v * R.negation_scalar
        elif i > 0 and low[i - 1] not in lexicon and low[i - 1] == "least":
            v = v * R.negation_scalar
        sentiments.append(v)
    if "but" in low:
        bi = low.index("but")
        sentiments = [s * R.but_before if j < bi else s * R.but_after if j > bi else s
                      for j, s in enumerate(sentiments)]
    if not sentiments:
        return {"pos": 0.0, "neu": 0.0, "neg": 0.0, "compound": 0.0}
    total = 0.0
    for s in sentiments:
        total += s
    ep = min(text.count("!"), R.exclamation_max) * R.exclamation_step
    qm = text.count("?")
    qa = 0.0 if qm <= 1 else (qm * R.question_step if qm <= 3 else R.question_max)
    punct = ep + qa
    if total > 0:
        total += punct
    elif total < 0:
        total -= punct
    compound = max(-1.0, min(1.0, total / math.sqrt(total * total + R.alpha)))
    pos_sum = neg_sum = 0.0
    neu = 0
    for s in sentiments:
        if s > 0:
            pos_sum += s + 1.0
        elif s < 0:
            neg_sum += s - 1.0
        else:
            neu += 1
    if pos_sum > abs(neg_sum):
        pos_sum += punct
    elif pos_sum < abs(neg_sum):
        neg_sum -= punct
    t = pos_sum + abs(neg_sum) + neu
    return {"pos": _pyround(abs(pos_sum / t), 3), "neu": _pyround(abs(neu / t), 3),
            "neg": _pyround(abs(neg_sum / t), 3), "compound": _pyround(compound, 4)}


def analyze(text, cleaned, lexicon: dict) -> dict:
    """The seven sentiment columns of one text, given also without links and extra white space."""
    if text is None or len(text.strip()) == 0:
        return {"positive": 0.0, "neutral": 1.0, "negative": 0.0, "compound": 0.0, "sentiment": "Neutral",
                "sentiment_bucket": "Neutral", "text_length": 0}
    s = polarity(cleaned, lexicon)
    c = s["compound"]
    label = "Positive" if c >= 0.05 else "Negative" if c <= -0.05 else "Neutral"
    bucket = ("Very Positive" if c >= 0.6 else "Positive" if c >= 0.05 else "Very Negative" if c <= -0.6
              else "Negative" if c <= -0.05 else "Neutral")
    return {"positive": s["pos"], "neutral": s["neu"], "negative": s["neg"], "compound": _pyround(c, 3),
            "sentiment": label, "sentiment_bucket": bucket, "text_length": len(text)}
