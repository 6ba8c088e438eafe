"""Parse assignments in source code or configuration and score their literals as likely secrets."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# How strongly a word in an assignment target's name suggests a secret.
SENSITIVE_WORDS = {
    "apikey": 1.0,
    "auth": 0.7,
    "credential": 0.9,
    "key": 0.6,
    "pass": 0.8,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "pwd": 0.9,
    "secret": 1.0,
    "token": 0.9,
}
# Qualifiers that mark a name containing "key" as a secret.
KEY_QUALIFIERS = {"access", "api", "encryption", "private", "signing"}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
DESCRIPTIVE_WORDS = set(
    "count env field file id label length name path prompt type url".split()
)
PLACEHOLDER = re.compile(
    r"(?i)changeme|example|placeholder|redacted|your[_ -]|^<.*>$|^(.)\1*$"
)

_TARGET = re.compile(
    r"""<(?P<element>[A-Za-z_][\w.-]*+)>
    | \#define[ \t]++(?P<macro>\w++)
    | (?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+) ["']?\]?[ \t]*+
      (?::[ \t]*+[A-Za-z_&][\w\[\]]*+[ \t]++=|:=|=>|=|:)(?![=:]|//)""",
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""[ \t]*+(?:
      [bfru]{0,2}(?P<quote>["'`])(?P<string>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
    | \$\{?(?P<variable>\w++)\}?
    | (?P<bare>[\w/.!@%^*~-][\w/.!@%^*~+=-]*+)(?![(\[]|:\s)
    )(?P<joined>[ \t]*+[+.](?=[ \t"'`$]))?""",
    re.VERBOSE,
)
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$([A-Z_]+\b)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Assignment:
    """An assignment to ``name`` that concatenates ``literals`` (spans) and earlier ``sources``."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    bits: float = 0.0


def find_secret_literals(
    text: str, threshold: float
) -> list[tuple[int, int, str, float]]:
    """Return ``(start, end, target, score)`` for each literal scoring at least ``threshold``.

    An assignment's score is the sensitivity of its name times the normalized entropy of its full
    value. The score propagates back to every assignment that the value was built from.
    """
    assignments = list(parse_assignments(text))
    best_scores = [
        (score_sensitivity(a.name) * min(a.bits / 32, 1), a.name) for a in assignments
    ]
    for i in reversed(range(len(assignments))):
        for source in assignments[i].sources:
            best_scores[source] = max(best_scores[source], best_scores[i])
    return [
        (start, end, target, score)
        for assignment, (score, target) in zip(assignments, best_scores, strict=True)
        for start, end in assignment.literals
        if score >= threshold
    ]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in order, resolving each referenced name to its most recent assignment."""
    index_by_name: dict[str, int] = {}
    entropy_bits: list[float] = []
    position = 0
    while target := _TARGET.search(text, position):
        assignment, position = Assignment(target[target.lastgroup]), target.end()
        while operand := _OPERAND.match(text, position):
            position = operand.end()
            names = [operand["variable"] or operand["bare"]]
            if operand["quote"]:
                names = [a or b for a, b in _INTERPOLATION.findall(operand["string"])]
                _add_literal(
                    assignment,
                    _INTERPOLATION.sub("", operand["string"]),
                    operand.span("string"),
                )
            elif (
                operand["bare"]
                and names[0] not in index_by_name
                and not _is_identifier(operand["bare"])
            ):
                _add_literal(assignment, operand["bare"], operand.span("bare"))
            assignment.sources += [
                index_by_name[name] for name in names if name in index_by_name
            ]
            if not operand["joined"] and not text.startswith(
                ("$", '"', ' "'), position
            ):
                break
        assignment.bits += sum(entropy_bits[source] for source in assignment.sources)
        index_by_name[assignment.name] = len(entropy_bits)
        entropy_bits.append(assignment.bits)
        yield assignment


def score_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    if "key" in words and KEY_QUALIFIERS.intersection(words):
        return 1.0
    singulars = [word.removesuffix("s") for word in words]
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words + singulars)


def _is_identifier(token: str) -> bool:
    """Check if an unquoted token is prose or an external variable (no digits or symbols)."""
    return (
        token.replace("_", "").replace(".", "").replace("-", "").rstrip("!").isalpha()
    )


def _add_literal(assignment: Assignment, value: str, span: tuple[int, int]) -> None:
    if value and not PLACEHOLDER.search(value):
        assignment.literals.append(span)
        assignment.bits += sum(
            n * math.log2(len(value) / n) for n in Counter(value).values()
        )
