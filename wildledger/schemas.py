"""Declared schemas of the source, lookup and target tables.

Column names are in French because they follow the field database and the exchange standard; the README
has a glossary. Geometries (WKT) and times of day are stored as strings.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
DEGREES = DecimalType(38, 18)
METRES = DecimalType(6, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SIGHTINGS = _build_schema(
    id_obs=LONG,
    date_obs=DATE,
    date_debut_obs=DATE,
    date_fin_obs=DATE,
    date_textuelle=STRING,
    regne=STRING,
    nom_vern=STRING,
    nom_complet=STRING,
    cd_nom=STRING,
    effectif_textuel=STRING,
    effectif_min=INT,
    effectif_max=INT,
    type_effectif=STRING,
    phenologie=STRING,
    id_waypoint=STRING,
    longitude=DEGREES,
    latitude=DEGREES,
    localisation=STRING,
    observateur=STRING,
    numerisateur=LONG,
    validateur=LONG,
    structure=STRING,
    remarque_obs=STRING,
    code_insee=STRING,
    id_lieu_dit=STRING,
    diffusable=BOOLEAN,
    precision=STRING,
    statut_validation=STRING,
    id_etude=LONG,
    id_protocole=LONG,
    effectif=INT,
    url_photo=STRING,
    commentaire_photo=STRING,
    decision_validation=STRING,
    heure_obs=STRING,
    determination=STRING,
    elevation=INT,
    geometrie=STRING,
)

# Accounts also hold passwords, phone numbers and postal addresses. They are not declared, so no job reads them.
ACCOUNTS = _build_schema(
    id_personne=LONG, nom=STRING, prenom=STRING, email=STRING, id_structure=LONG
)

ACCOUNT_ROLES = _build_schema(id_personne=LONG, role=STRING)

ORGANISATIONS = _build_schema(
    id_structure=LONG,
    nom_structure=STRING,
    detail_nom_structure=STRING,
    statut=STRING,
    adresse_1=STRING,
    code_postal=STRING,
    ville=STRING,
    pays=STRING,
    tel=STRING,
    fax=STRING,
    courriel_1=STRING,
    courriel_2=STRING,
    site_web=STRING,
    remarque=STRING,
    createur=LONG,
    diffusable=BOOLEAN,
    date_maj=DATE,
)

PLACES = _build_schema(id=STRING, nom=STRING, geometrie=STRING)

TAXA = _build_schema(cd_nom=LONG, cd_ref=LONG, cd_sup=LONG, rang=STRING, lb_nom=STRING)

TAXON_STATUS = _build_schema(cd_ref=LONG, threat=STRING, protection=STRING)

ZONES = _build_schema(
    zone_id=LONG, zone_type=STRING, code=STRING, nom=STRING, geometrie=STRING
)

DATASETS = _build_schema(
    jdd_id=STRING,
    jdd_code=STRING,
    jdd_description=STRING,
    jdd_metadonnee_dee_id=STRING,
    jdd_cadre=STRING,
)

PEOPLE = _build_schema(
    id_personne=LONG,
    identite=STRING,
    mail=STRING,
    organisme=STRING,
    prenom=STRING,
    nom=STRING,
    anonymiser=BOOLEAN,
    identifiant_origine=LONG,
)

OBSERVATIONS = _build_schema(
    cle_obs=LONG,
    identifiant_permanent=STRING,
    statut_observation=STRING,
    cd_nom=LONG,
    cd_ref=LONG,
    version_taxref=STRING,
    nom_cite=STRING,
    denombrement_min=INT,
    denombrement_max=INT,
    objet_denombrement=STRING,
    type_denombrement=STRING,
    commentaire=STRING,
    date_debut=DATE,
    date_fin=DATE,
    heure_debut=STRING,
    heure_fin=STRING,
    date_determination=DATE,
    altitude_min=METRES,
    altitude_moy=METRES,
    altitude_max=METRES,
    profondeur_min=METRES,
    profondeur_moy=METRES,
    profondeur_max=METRES,
    code_idcnp_dispositif=STRING,
    dee_date_derniere_modification=TIMESTAMP,
    dee_date_transformation=TIMESTAMP,
    dee_floutage=STRING,
    diffusion_niveau_precision=STRING,
    ds_publique=STRING,
    identifiant_origine=STRING,
    jdd_code=STRING,
    jdd_id=STRING,
    jdd_metadonnee_dee_id=STRING,
    jdd_source_id=STRING,
    organisme_gestionnaire_donnees=STRING,
    org_transformation=STRING,
    statut_source=STRING,
    reference_biblio=STRING,
    sensible=STRING,
    sensi_date_attribution=TIMESTAMP,
    sensi_niveau=STRING,
    sensi_referentiel=STRING,
    sensi_version_referentiel=STRING,
    validite_niveau=STRING,
    validite_date_validation=DATE,
    descriptif_sujet=STRING,
    donnee_complementaire=STRING,
    precision_geometrie=INT,
    nature_objet_geo=STRING,
    geom=STRING,
)

ID_LEDGER = _build_schema(
    jdd_id=STRING,
    identifiant_origine=STRING,
    identifiant_permanent=STRING,
    dee_date_derniere_modification=TIMESTAMP,
    dee_date_transformation=TIMESTAMP,
)

# Link rows include the observation's dataset id, so one dataset's links can be replaced without reading the rest.
OBSERVATION_PEOPLE = _build_schema(
    cle_obs=LONG, id_personne=LONG, role_personne=STRING, jdd_id=STRING
)

ZONE_RELATIONS = _build_schema(
    cle_obs=LONG, zone_id=LONG, zone_type=STRING, jdd_id=STRING
)

ATTRIBUTES = _build_schema(cle_obs=LONG, parametre=STRING, valeur=STRING, jdd_id=STRING)

CROSSWALK = _build_schema(source_id=LONG, target_id=LONG)

OBSERVER_BRIDGE = _build_schema(id_obs=LONG, position=INT, id_personne=LONG)

VALIDATION_ERROR = _build_schema(column_name=STRING, bad_value=STRING, reason=STRING)

QUARANTINE = StructType(
    [*SIGHTINGS, StructField("faults", ArrayType(VALIDATION_ERROR))]
)

SOURCE_TABLES = {
    "src_sightings": SIGHTINGS,
    "src_people": ACCOUNTS,
    "src_organisations": ORGANISATIONS,
    "src_places": PLACES,
}

LOOKUP_TABLES = {"taxa": TAXA, "taxon_status": TAXON_STATUS, "zones": ZONES}

STAGING_TABLES = {
    "person_crosswalk": CROSSWALK,
    "observer_bridge": OBSERVER_BRIDGE,
    "quarantine": QUARANTINE,
}

TARGET_TABLES = {
    "datasets": DATASETS,
    "people": PEOPLE,
    "observations": OBSERVATIONS,
    "id_ledger": ID_LEDGER,
    "observation_people": OBSERVATION_PEOPLE,
    "observation_zones": ZONE_RELATIONS,
    "observation_attributes": ATTRIBUTES,
}

STREAM_TABLES = {
    "stream_quarantine": StructType([*QUARANTINE, StructField("jdd_id", STRING)]),
    "deliveries": _build_schema(
        jdd_id=STRING, identifiant_origine=STRING, n_deliveries=LONG
    ),
    "monthly_taxon_counts": _build_schema(
        month_start=DATE,
        cd_ref=LONG,
        n_sightings=LONG,
        n_present=LONG,
        n_individuals=LONG,
    ),
    "threatened_alerts": _build_schema(
        id_obs=LONG, alert=STRING, cd_ref=LONG, code_insee=STRING
    ),
    "first_records": _build_schema(
        code_insee=STRING,
        cd_ref=LONG,
        first_date=DATE,
        first_id_obs=LONG,
        last_date=DATE,
    ),
    "counted_sightings": _build_schema(id_obs=LONG),
    "campaign_sightings": _build_schema(id_obs=LONG),
    "observer_days": _build_schema(source_id=LONG, day=DATE),
    "observer_campaigns": _build_schema(
        source_id=LONG, first_date=DATE, last_date=DATE, n_days=LONG, n_sightings=LONG
    ),
}

# The status records that marked each dataset's taxa as sensitive, persisted so later imports also withhold them.
RULE_TABLES = {
    "withheld_taxa": StructType([*TAXON_STATUS, StructField("jdd_id", STRING)])
}

TABLE_SCHEMAS = (
    SOURCE_TABLES
    | LOOKUP_TABLES
    | STAGING_TABLES
    | TARGET_TABLES
    | STREAM_TABLES
    | RULE_TABLES
)

PUBLIC_TABLES = ("published", "open_data", "occurrences")

# Columns that may be missing from target tables written by other tools. The first job that needs one adds it.
ADDED_COLUMNS = {"people": {"identifiant_origine"}, "observation_people": {"jdd_id"}}
