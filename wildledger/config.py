"""Import configuration: dataset metadata, invalid record handling and business rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes for four legacy rules. They are off by default because they change published values."""

    presence_from_bounds: bool = False
    sex_from_phenology: bool = False
    withheld_is_sensitive: bool = False
    subject_texts: bool = False

    @classmethod
    def all(cls) -> Corrections:
        return cls(True, True, True, True)


@dataclass(frozen=True)
class Publication:
    """A publication rule: a SQL filter for public observations and the columns or SQL expressions to select."""

    condition: str = "sensi_niveau = '0'"
    columns: Sequence[str] = ("identifiant_permanent", "cd_ref", "date_debut", "geom")

    def __call__(self, observations: DataFrame) -> DataFrame:
        return observations.filter(self.condition).selectExpr(*self.columns)


@dataclass(frozen=True)
class SensitiveList:
    """A named list that marks taxa as sensitive if they have any of these threat categories or protection codes."""

    name: str = "Ref_provisoire_971"
    version: str = "1.0"
    threats: Sequence[str] = ("CR", "EN", "RE", "EW", "NE", "DD")
    protections: Sequence[str] = ("EPN", "EPC", "EPI")


@dataclass(frozen=True)
class ImportConfig:
    """Configuration for a single import.

    Attributes:
        dataset_id: ID of the target dataset.
        run_time: Timestamp applied to all records the run creates.
        title, description, programme: Registry metadata, used if the dataset is not registered yet.
        organisation: Code of the organisation that manages and transforms the data.
        utc_offset: UTC offset of the source's local times.
        taxon_list_version: Version of the taxon list that codes are resolved against.
        strict: Fail on any invalid sighting instead of quarantining it.
        incremental: Merge into the stored dataset, preserving its keys, instead of overwriting it.
        compared: Observation columns used for change detection during a merge. Defaults to all
            source-derived columns, so that revoking permission to publish takes effect.
        retain_absent_ids: Keep ledger entries of records missing from the source, to reuse their IDs if they reappear.
        relate_shapes: Spatially join lines, polygons and multipoints to zones, in addition to points.
        unique_person_key: Columns of ``people`` that form a unique key, enforced for new people.
        attributes: Source columns to unpivot into parameter/value rows, mapped to their labels.
        corrections: Which legacy rules to fix.
        publication: A new publication rule. If omitted, the current rule applies, falling back to the default.
        sensitive_list: If set, observations of its taxa are withheld regardless of the producer's permission. It
            applies to the dataset until replaced; a list with no codes removes the restriction.
    """

    dataset_id: str
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    title: str | None = None
    description: str | None = None
    programme: str = "occasional"
    organisation: str = "ORG"
    utc_offset: str = "-04:00"
    taxon_list_version: str = "11.0"
    strict: bool = False
    incremental: bool = False
    compared: Sequence[str] | None = None
    retain_absent_ids: bool = False
    relate_shapes: bool = False
    unique_person_key: Sequence[str] = ()
    attributes: Mapping[str, str] = field(default_factory=dict)
    corrections: Corrections = Corrections()
    publication: Publication | None = None
    sensitive_list: SensitiveList | None = None

    def __post_init__(self) -> None:
        if not self.dataset_id:
            raise ValueError("dataset_id must not be empty")
        if self.run_time.tzinfo is None:
            raise ValueError("run_time must carry a time zone")

    def to_dict(self) -> dict:
        """Return the config as a JSON-serialisable dict."""
        return asdict(self) | {"run_time": self.run_time.isoformat()}

    @classmethod
    def from_dict(cls, settings: Mapping) -> ImportConfig:
        """Build a config from a mapping in ``to_dict`` format; omitted settings keep their defaults."""
        values = dict(settings)
        if unknown_keys := values.keys() - {
            config_field.name for config_field in fields(cls)
        }:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        if isinstance(values.get("run_time"), str):
            values["run_time"] = datetime.fromisoformat(values["run_time"])
        sections = {
            "corrections": Corrections,
            "publication": Publication,
            "sensitive_list": SensitiveList,
        }
        for name, section_cls in sections.items():
            if values.get(name) is not None:
                values[name] = section_cls(**values[name])
        return cls(**values)
