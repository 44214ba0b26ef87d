"""Keys, rules and dialects of the synthetic health-records datasets.

The engine itself knows nothing about health records; this module is the
configuration a deployment hands it. Schemas are not here: they come from the
schema registry (a folder of ``.ddl`` files), so adding a dataset means adding
a schema file and, if it is keyed, one line below.
"""

from __future__ import annotations

from collections.abc import Mapping

from tidemark.spec import CsvDialect, DatasetSpec, Rule

# Key columns of each dataset, in key order.
DATASET_KEYS: dict[str, tuple[str, ...]] = {
    "allergies": ("patient_id", "encounter_id", "code"),
    "careplans": ("careplan_id",),
    "claims": ("claim_id",),
    "claims_transactions": ("claims_transaction_id",),
    "conditions": ("patient_id", "encounter_id", "code"),
    "devices": ("patient_id", "encounter_id", "code"),
    "encounters": ("encounter_id",),
    "imaging_studies": ("imaging_study_id",),
    "immunizations": ("patient_id", "encounter_id", "code"),
    "medications": ("patient_id", "payer_id", "encounter_id", "code"),
    "observations": ("patient_id", "encounter_id", "category", "code"),
    "organizations": ("organization_id",),
    "patients": ("patient_id",),
    "payer_transitions": ("patient_id", "member_id", "payer_id", "secondary_payer_id"),
    "payers": ("payer_id",),
    "procedures": ("patient_id", "encounter_id", "code"),
    "providers": ("provider_id",),
    "supplies": ("patient_id", "encounter_id", "code"),
}

# Quality rules per dataset: (rule name, SQL predicate, action). The rule
# names are kept exactly as the pipeline publishes them in its metrics,
# spelling included.
DATASET_RULES: dict[str, tuple[Rule, ...]] = {
    "encounters": (
        Rule("valid patient_id", "patient_id IS NOT NULL", "drop"),
        Rule("positive payer_coverage", "payer_coverage >= 0", "warn"),
    ),
    "claims_transactions": (Rule("positive payments", "payments >= 0", "warn"),),
    "medications": (Rule("postive total_cost", "total_cost >= 0", "warn"),),
}

# Preamble lines written above the header, per dataset.
DATASET_SKIP_ROWS: dict[str, int] = {"payer_transitions": 2}


def dialect_for(name: str) -> CsvDialect:
    return CsvDialect(skip_rows=DATASET_SKIP_ROWS.get(name, 0))


def dataset_specs(registry: Mapping[str, str]) -> dict[str, DatasetSpec]:
    """Build a spec per registered dataset from ``{table_name: ddl}``."""
    return {
        name: DatasetSpec(
            name=name,
            ddl=ddl,
            keys=DATASET_KEYS.get(name),
            rules=DATASET_RULES.get(name, ()),
            dialect=dialect_for(name),
        )
        for name, ddl in registry.items()
    }
