"""Reference SQL: independent DuckDB statements of what several jobs return.

Each statement lives beside its job as a top-level constant and reads the input tables as
views of the same names. Tests run them with DuckDB and compare the results with the
Spark jobs.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    from variantlab.plans import annotation, clinical, evidence, features, profile, somatic

    return {
        "ingest_variants": clinical.INGEST_VARIANTS_SQL,
        "preprocess_variants": clinical.PREPROCESS_VARIANTS_SQL,
        "gene_variant_burden": clinical.GENE_VARIANT_BURDEN_SQL,
        "gene_conditions": clinical.GENE_CONDITIONS_SQL,
        "cross_assembly_pairs": clinical.CROSS_ASSEMBLY_PAIRS_SQL,
        "record_revisions": clinical.RECORD_REVISIONS_SQL,
        "somatic_calls": somatic.SOMATIC_CALLS_SQL,
        "somatic_recurrence": somatic.SOMATIC_RECURRENCE_SQL,
        "somatic_integration": somatic.SOMATIC_INTEGRATION_SQL,
        "match_stored_loci": somatic.SOMATIC_INTEGRATION_SQL,
        "rank_somatic_matches": somatic.RANK_SOMATIC_MATCHES_SQL,
        "somatic_summary": somatic.SOMATIC_SUMMARY_SQL,
        "quarantine_bad_mutations": somatic.QUARANTINE_BAD_MUTATIONS_SQL,
        "distinct_mutation_rows": somatic.DISTINCT_MUTATION_ROWS_SQL,
        "sample_mutation_burden": somatic.SAMPLE_MUTATION_BURDEN_SQL,
        "somatic_hotspots_top": somatic.SOMATIC_HOTSPOTS_TOP_SQL,
        "panel_gene_comutation": somatic.PANEL_GENE_COMUTATION_SQL,
        "panel_gene_evidence": somatic.PANEL_GENE_EVIDENCE_SQL,
        "maf_file_mutation_counts": somatic.MAF_FILE_MUTATION_COUNTS_SQL,
        "preview_variants": evidence.PREVIEW_VARIANTS_SQL,
        "residue_evidence": evidence.RESIDUE_EVIDENCE_SQL,
        "tumour_sample_report": evidence.TUMOUR_SAMPLE_REPORT_SQL,
        "locate_tumour_calls": evidence.LOCATE_TUMOUR_CALLS_SQL,
        "clean_hgnc": annotation.CLEAN_HGNC_SQL,
        "clean_intogen": annotation.CLEAN_INTOGEN_SQL,
        "driver_genes": annotation.DRIVER_GENES_SQL,
        "ensembl_records": annotation.ENSEMBL_RECORDS_SQL,
        "civic_records": annotation.CIVIC_RECORDS_SQL,
        "ensembl_lookup": annotation.ENSEMBL_LOOKUP_SQL,
        "location_features": annotation.LOCATION_FEATURES_SQL,
        "driver_features": annotation.DRIVER_FEATURES_SQL,
        "enrich_hgnc": annotation.ENRICH_HGNC_SQL,
        "enrich_intogen": annotation.ENRICH_INTOGEN_SQL,
        "enrich_ensembl": annotation.ENRICH_ENSEMBL_SQL,
        "enrich_civic": annotation.ENRICH_CIVIC_SQL,
        "annotate_variants": annotation.ANNOTATE_VARIANTS_SQL,
        "duplicate_annotation_keys": annotation.DUPLICATE_ANNOTATION_KEYS_SQL,
        "hgnc_coverage": annotation.HGNC_COVERAGE_SQL,
        "intogen_coverage": annotation.INTOGEN_COVERAGE_SQL,
        "ensembl_coverage": annotation.ENSEMBL_COVERAGE_SQL,
        "civic_coverage": annotation.CIVIC_COVERAGE_SQL,
        "gene_driver_summary": annotation.GENE_DRIVER_SUMMARY_SQL,
        "driver_role_counts": annotation.DRIVER_ROLE_COUNTS_SQL,
        "locus_group_counts": annotation.LOCUS_GROUP_COUNTS_SQL,
        "gdc_file_manifest": annotation.GDC_FILE_MANIFEST_SQL,
        "preferred_maf_file": annotation.PREFERRED_MAF_FILE_SQL,
        "significance_counts": profile.SIGNIFICANCE_COUNTS_SQL,
        "gene_symbol_counts": profile.GENE_SYMBOL_COUNTS_SQL,
        "variant_type_top": profile.VARIANT_TYPE_TOP_SQL,
        "assembly_counts": profile.ASSEMBLY_COUNTS_SQL,
        "target_class_counts": profile.TARGET_CLASS_COUNTS_SQL,
        "missing_counts": profile.MISSING_COUNTS_SQL,
        "table_profile": profile.TABLE_PROFILE_SQL,
        "explore_variants": profile.EXPLORE_VARIANTS_SQL,
        "allele_review_features": features.ALLELE_REVIEW_FEATURES_SQL,
        "review_score": features.REVIEW_SCORE_SQL,
        "binary_target": features.BINARY_TARGET_SQL,
        "one_hot_levels": features.ONE_HOT_LEVELS_SQL,
        "constant_features": features.CONSTANT_FEATURES_SQL,
        "standardize_stats": features.STANDARDIZE_STATS_SQL,
        "class_weights": features.CLASS_WEIGHTS_SQL,
        "sanitize_features": features.SANITIZE_FEATURES_SQL,
    }
