"""Fixed vocabularies: the cancer-gene panel and the clinical-significance label sets.

These values define what the pipeline selects and how it labels variants, so they are
stated here once, in their natural order, and shared by every operator.
"""

from __future__ import annotations

# The cancer-gene panel, in priority order. Order matters: when a variant lists several
# panel genes, the first one in this list becomes its primary gene.
PANEL: tuple[str, ...] = (
    "BRCA1",
    "BRCA2",
    "TP53",
    "PTEN",
    "PALB2",
    "CHEK2",
    "ATM",
    "PIK3CA",
    "ERBB2",
    "AKT1",
)

# Clinical-significance texts (stripped, lower-cased) for the four-way clinical class.
PATHOGENIC_LABELS: tuple[str, ...] = (
    "pathogenic",
    "likely pathogenic",
    "pathogenic/likely pathogenic",
    "pathogenic/likely pathogenic/pathogenic, low penetrance",
    "likely pathogenic, low penetrance",
)
BENIGN_LABELS: tuple[str, ...] = (
    "benign",
    "likely benign",
    "benign/likely benign",
)
UNCERTAIN_LABELS: tuple[str, ...] = (
    "uncertain significance",
    "uncertain significance/vus-mid",
)
CONFLICTING_MARKER = "conflicting classifications"

# Clinical-significance texts (stripped, lower-cased) for the binary target of the second
# feature table. Low-penetrance, uncertain and conflicting labels are deliberately absent.
TARGET_POSITIVE_LABELS: tuple[str, ...] = (
    "pathogenic",
    "likely pathogenic",
    "pathogenic/likely pathogenic",
)
TARGET_NEGATIVE_LABELS: tuple[str, ...] = (
    "benign",
    "likely benign",
    "benign/likely benign",
)

# Variant types counted as indels (Duplication is not one).
INDEL_TYPES: tuple[str, ...] = ("Indel", "Insertion", "Deletion")
SNV_TYPE = "single nucleotide variant"

# Review-status phrases (lower-case) and their evidence score. When several phrases occur,
# the weakest one wins, so they are tested from the weakest up.
REVIEW_SCORES: tuple[tuple[str, int], ...] = (
    ("single submitter", 1),
    ("multiple submitters", 2),
    ("expert panel", 3),
    ("practice guideline", 4),
)
EXPERT_REVIEW_PHRASES: tuple[str, ...] = ("expert panel", "practice guideline")

# Tumour-study defaults: the study project and the preferred mutation-file workflow.
TUMOUR_PROJECT = "TCGA-BRCA"
PREFERRED_WORKFLOW = "Aliquot Ensemble Somatic Variant Merging and Masking"
MAF_FILE_FILTER: tuple[tuple[str, str], ...] = (
    ("access", "open"),
    ("data_category", "Simple Nucleotide Variation"),
    ("data_type", "Masked Somatic Mutation"),
    ("data_format", "MAF"),
)

# Driver roles flagged as features (exact, case-sensitive tokens of the role list).
DRIVER_ROLES: tuple[tuple[str, str], ...] = (
    ("IntOGenHasLoFRole", "LoF"),
    ("IntOGenHasActivatingRole", "Act"),
    ("IntOGenHasAmbiguousRole", "ambiguous"),
)

NOT_ANNOTATED = "Not annotated"
