"""Mappings from field database labels to exchange standard codes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Code = str | int | None


def recode(
    label: Column,
    codes: Mapping[str, Code],
    default: Code | Column = None,
    on_null: Code = None,
) -> Column:
    """Map labels to codes by exact match. Unmapped labels get ``default``, as do nulls unless ``on_null`` is set."""
    case_expr = F.when(label.isNull(), default if on_null is None else on_null)
    for known_label, code in codes.items():
        case_expr = case_expr.when(label == known_label, code)
    return case_expr.otherwise(default)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


@dataclass(frozen=True)
class Vocabulary:
    """Label-to-code mapping for one source column."""

    column: str
    codes: Mapping[str, Code]
    default: Code = None
    on_null: Code = None
    ignore_case: bool = False

    def code(self) -> Column:
        label, codes = F.col(self.column), self.codes
        if self.ignore_case:
            label, codes = F.lower(label), {
                known_label.lower(): code for known_label, code in codes.items()
            }
        return recode(label, codes, self.default, self.on_null)


# Source labels and their exchange standard codes. Spellings match the field database, including inconsistent accents.
PENDING = "à valider"
REJECTED = "non valide"
ACCEPTED = "validée"
FOUND_DEAD = "Cadavre"
VALIDITY = Vocabulary(
    "statut_validation",
    {PENDING: "3", REJECTED: "4", ACCEPTED: "1"},
    default="1",
    on_null="6",
)
OBSERVATION_METHOD = Vocabulary(
    "determination",
    {
        "Vu": "0",
        "Entendu": "1",
        "Indéterminé": "21",
        "Indice de présence": "20",
        FOUND_DEAD: "20",
        "Capture": "20",
    },
    default="21",
)
BIOLOGICAL_STATE = Vocabulary(
    "determination",
    {
        "Vu": "2",
        "Entendu": "2",
        "Indéterminé": "0",
        "Indice de présence": "0",
        FOUND_DEAD: "3",
        "Capture": "2",
    },
    default="1",
)
SEX = Vocabulary(
    "phenologie",
    {"Femelle": 2, "Mâle": 3, "Indeterminé": 1},
    default=0,
    ignore_case=True,
)
LIFE_STAGE = Vocabulary(
    "type_effectif",
    {"Adulte": 2, "Indeterminé": 0, "Juvénile": 3, "Oeuf/ponte": 9},
    default=0,
)
PRECISION_METRES = Vocabulary(
    "precision", {"0 à 10m": 10, "10 à 100m": 100, "100 à 500m": 500}
)
ORGANISATION_LABELS = {"PERSO": "Indépendant"}

VOCABULARIES = (
    VALIDITY,
    OBSERVATION_METHOD,
    BIOLOGICAL_STATE,
    SEX,
    LIFE_STAGE,
    PRECISION_METRES,
)

# Exchange standard codes that jobs compare against.
PRESENT, NOT_SEEN = "Pr", "No"
YES, NO = "OUI", "NON"
OPEN_LEVEL, WITHHELD_LEVEL = "0", "4"
BLURRED_LEVELS = ("1", "2", "3")
OBSERVER_ROLE = "Obs"
