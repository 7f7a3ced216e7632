"""Small local models that the inference jobs run when no model is supplied.

The inference operators take any picklable callable from a prompt string to a response
string (or a factory building one per task), such as a client of a serving endpoint.
These stand-ins are deterministic and need no network, so every job runs end to end on
a laptop or a cluster without credentials. Each is a few lines of plain Python.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_TERM = re.compile(r"[^\W\d_][\w'-]*|\d+", re.UNICODE)


def _terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def _sentences(text: str) -> list[str]:
    return [s.strip() for s in _SENTENCE_END.split(text) if s.strip()]


def _text(prompt: str) -> str:
    """What follows the prompt's first 'Text: ', which ends the instruction."""
    return prompt.partition("Text: ")[2] or prompt


class ContextModel:
    """Answers with the sentence of the context that shares most terms with the question.

    The prompt holds 'Question: ' and the question, then a line 'Context:' and the context.
    """

    def __call__(self, prompt: str) -> str:
        head, _, context = prompt.partition("\nContext:\n")
        question = head.partition("Question: ")[2] or head
        asked = set(_terms(question))
        shared = {s: len(asked.intersection(_terms(s))) for s in _sentences(context)}
        best = max(shared, key=shared.get, default=None)
        return best if best and shared[best] else f"No context answers: {question}"


class SummaryModel:
    """Sums up every line of a text by its sentence with the most frequent terms of the text."""

    def __call__(self, prompt: str) -> str:
        text = _text(prompt)
        counts = Counter(_terms(text))
        lines = [_sentences(line) for line in text.split("\n")]
        return "\n".join(max(line, key=lambda s: sum(counts[t] for t in set(_terms(s)))) for line in lines if line)


class QuestionWriter:
    """Writes a question about the most frequent longer terms of a text, answered by its summary, as JSON."""

    def __call__(self, prompt: str) -> str:
        text = _text(prompt)
        topics = Counter(t for t in _terms(text) if len(t) > 3).most_common(4)
        return json.dumps({"question": f"What is said about {', '.join(t for t, _ in topics) or text}?",
                           "answer": SummaryModel()(prompt)})


class KeywordLabeler:
    """Labels a text with the label whose keywords occur most often; intensity is the hit share.

    Answers JSON ``{"label": ..., "intensity": ...}``; 'other' when no keyword occurs.
    """

    def __init__(self, labels: dict[str, list[str]]):
        self.labels = labels

    def __call__(self, prompt: str) -> str:
        text = _text(prompt).lower()
        terms = _TERM.findall(text)
        counts = {k: sum(1 for t in terms if t in set(v)) for k, v in self.labels.items()}
        best = max(sorted(counts), key=lambda k: counts[k]) if counts else None
        if not best or counts[best] == 0:
            return json.dumps({"label": "other", "intensity": 0.0})
        return json.dumps({"label": best, "intensity": round(min(1.0, counts[best] / max(1, len(terms)) * 10), 3)})


class PatternExtractor:
    """Extracts fields by regular expression (first group, else the whole match) and answers JSON.

    Values of digits alone are numbers.
    """

    def __init__(self, fields: dict[str, str]):
        self.fields = {k: re.compile(v, re.IGNORECASE) for k, v in fields.items()}

    def __call__(self, prompt: str) -> str:
        text = _text(prompt)
        out = {}
        for name, pattern in self.fields.items():
            m = pattern.search(text)
            value = m.group(1 if m.groups() else 0) if m else None
            out[name] = int(value) if value and value.isdecimal() else value
        return json.dumps(out)


class CapitalizedEntityTagger:
    """Tags runs of capitalized words (two or more, or one after a lower-case word) as entities."""

    _RUN = re.compile(r"\b([A-Z][\w'-]+(?:\s+[A-Z][\w'-]+)+)")

    def __call__(self, text: str) -> list[dict]:
        return [{"text": m.group(1), "type": "NAME", "start": m.start(1)} for m in self._RUN.finditer(text or "")]


class HashingEmbedder:
    """Unit-length vector of signed hashed term counts, ``dim`` components."""

    def __init__(self, dim: int = 64):
        self.dim = dim

    def __call__(self, text: str) -> list[float]:
        vec = [0.0] * self.dim
        for term in _TERM.findall((text or "").lower()):
            h = int.from_bytes(hashlib.md5(term.encode("utf-8")).digest()[:8], "little")
            vec[h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norm = math.sqrt(sum(v * v for v in vec))
        return [v / norm for v in vec] if norm else vec


class OverlapJudge:
    """Judges an answer by the terms that it shares with a reference text.

    The prompt holds a 'Rubric:' line and 'Reference:' and 'Answer:' sections; the answer is JSON with a
    verdict, a 1-5 rating and a rationale. Most rubrics want the reference's terms in the answer.
    Groundedness and context use want the answer's terms in the reference. Where a reference ends
    with words to avoid, each one in the answer counts against it.
    """

    def __init__(self, threshold: float = 0.3):
        self.threshold = threshold

    def __call__(self, prompt: str) -> str:
        rubric, _, rest = prompt.partition("Reference:")
        reference, _, answer = rest.partition("\nAnswer:")
        _, avoiding, avoided = reference.partition("Avoid:")
        wanted, given = set(_terms(reference)), set(_terms(answer))
        if avoiding:
            found = given.intersection(_terms(avoided))
            share, why = 1 - min(4, len(found)) / 4, f"{len(found)} terms to avoid"
            passed = not found
        else:
            if "groundedness" in rubric or "context_use" in rubric:
                wanted, given = given, wanted
            share = len(wanted & given) / len(wanted) if wanted else 0.0
            passed, why = share >= self.threshold, f"{len(wanted & given)} of {len(wanted)} terms present"
        return json.dumps({"verdict": "yes" if passed else "no", "rating": 1 + min(4, int(share * 5)), "rationale": why})


class PassageJudge:
    """Names the sentence of the documents that has most terms of a claim, if it has at least the share ``threshold`` of them.

    The prompt is JSON with ``claim`` and ``documents``; so is the answer, with ``passage``.
    """

    def __init__(self, threshold: float = 0.6):
        self.threshold = threshold

    def __call__(self, prompt: str) -> str:
        asked = json.loads(prompt)
        terms = set(_terms(asked["claim"]))
        share = {s: len(terms.intersection(_terms(s))) / len(terms) for text in asked["documents"] for s in _sentences(text)} if terms else {}
        best = max(share, key=share.get, default=None)
        return json.dumps({"passage": best if best and share[best] >= self.threshold else None})


class AttributeLister:
    """Turns a description of 'name: value;' pairs into a JSON object; numbers are numbers and several words a list."""

    def __call__(self, prompt: str) -> str:
        found = {}
        for name, value in re.findall(r"([^:;]+): ([^;]*);", _text(prompt)):
            try:
                found[name.strip()] = float(value)
            except ValueError:
                found[name.strip()] = value.split() if " " in value else value
        return json.dumps(found)


class SeverityModel:
    """Severity 0-6 per moderation category from counts of listed words; answers JSON."""

    def __init__(self, lexicon: dict[str, list[str]]):
        self.lexicon = lexicon

    def __call__(self, text: str) -> str:
        terms = _TERM.findall((text or "").lower())
        return json.dumps({k: min(6, sum(1 for t in terms if t in set(v))) for k, v in self.lexicon.items()})


class ToolPlanner:
    """A tool-using assistant: calls ``tool`` with the user's question once, then answers from the result.

    The prompt is a JSON list of messages; the answer is JSON ``{"content": ...}`` or
    ``{"tool_call": {"name": ..., "arguments": ...}}``.
    """

    def __init__(self, tool: str = "search_docs"):
        self.tool = tool

    def __call__(self, prompt: str) -> str:
        messages = json.loads(prompt)
        last = messages[-1] if messages else {"role": "user", "content": ""}
        if last.get("role") == "tool":
            return json.dumps({"content": f"Based on the {self.tool} result: {last.get('content') or ''}"})
        question = next((m.get("content") for m in reversed(messages) if m.get("role") == "user"), "") or ""
        return json.dumps({"tool_call": {"name": self.tool, "arguments": json.dumps({"q": question})}})


def describe_address(request: str) -> str:
    """Describe the images of a chat request by the words in their addresses; it never opens them."""
    parts = json.loads(request)["messages"][-1]["content"]
    words = [w for p in parts if p["type"] == "image_url" for w in re.findall(r"[^\W_]+", p["image_url"]["url"])]
    return "An image about " + " ".join(words)


def read_recording(name: str, content: bytes) -> str:
    """The words of a "recording" that is a text file."""
    return content.decode("utf-8", "replace")
