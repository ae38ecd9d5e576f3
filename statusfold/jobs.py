"""Job entry points: each takes a Spark session and a release folder, returns a DataFrame.

A release folder holds the input tables as Parquet datasets named
after the tables. The functions here only open the inputs and call the
plans; all logic lives in :mod:`statusfold.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusfold import config
from statusfold.operators import categories, filters, hierarchy
from statusfold.operators.ordering import with_position
from statusfold.plans import audits, changes, checklists, citations, inheritance, national, patches, regional, species_lists, trends
from statusfold.sinks import csv
from statusfold.sources.tables import PREVIOUS, Inputs


def _open(spark: SparkSession, input_dir: str) -> Inputs:
    return Inputs(spark, input_dir)


def _national_family(spark: SparkSession, input_dir: str, code_col: str, fauna: bool) -> DataFrame:
    inputs = _open(spark, input_dir)
    if fauna:
        facts = national.national_fauna_facts(inputs.statuses)
        families = config.FAUNA_NATIONAL
    else:
        facts = national.national_flora_facts(inputs.statuses)
        families = config.FLORA_NATIONAL
    family = next(f for f in families if f.code_col == code_col)
    return national.single_family(facts, family)


def lrn_fauna(spark: SparkSession, input_dir: str) -> DataFrame:
    """National red list per animal taxon, birds excluded."""
    return _national_family(spark, input_dir, "LRN", fauna=True)


def dh_fauna(spark: SparkSession, input_dir: str) -> DataFrame:
    """Habitats Directive codes (first occurrences) and remarks per animal taxon."""
    return _national_family(spark, input_dir, "DH", fauna=True)


def do_fauna(spark: SparkSession, input_dir: str) -> DataFrame:
    """Birds Directive codes (first occurrences) and remarks per animal taxon."""
    return _national_family(spark, input_dir, "DO", fauna=True)


def pn_fauna(spark: SparkSession, input_dir: str) -> DataFrame:
    """National protection codes and remarks per animal taxon."""
    return _national_family(spark, input_dir, "PN", fauna=True)


def lrn_flora(spark: SparkSession, input_dir: str) -> DataFrame:
    """National red list per plant taxon, any territory."""
    return _national_family(spark, input_dir, "LRN", fauna=False)


def dh_flora(spark: SparkSession, input_dir: str) -> DataFrame:
    """Habitats Directive codes (first occurrences) and remarks per plant taxon."""
    return _national_family(spark, input_dir, "DH", fauna=False)


def pn_flora(spark: SparkSession, input_dir: str) -> DataFrame:
    """National protection codes and remarks per plant taxon."""
    return _national_family(spark, input_dir, "PN", fauna=False)


def _bird_season(spark: SparkSession, input_dir: str, season: str) -> DataFrame:
    inputs = _open(spark, input_dir)
    seasons = [s for s in config.BIRD_SEASONS if s[0] == season]
    return national.fold_bird_lists(
        inputs.bird_redlists, seasons
    )


def lrn_breeding_birds(spark: SparkSession, input_dir: str) -> DataFrame:
    """National breeding-bird red list per taxon, population lines excluded."""
    return _bird_season(spark, input_dir, "N")


def lrn_wintering_birds(spark: SparkSession, input_dir: str) -> DataFrame:
    """National wintering-bird red list per taxon, population lines excluded."""
    return _bird_season(spark, input_dir, "H")


def lrn_passage_birds(spark: SparkSession, input_dir: str) -> DataFrame:
    """National passage-bird red list per taxon, population lines excluded."""
    return _bird_season(spark, input_dir, "P")


def national_fauna_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """National animal status lines of mainland France or France."""
    facts = national.national_fauna_facts(_open(spark, input_dir).statuses)
    return facts.select(*national.FACT_COLUMNS)


def national_flora_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """National plant status lines, any territory."""
    facts = national.national_flora_facts(_open(spark, input_dir).statuses)
    return facts.select(*national.FACT_COLUMNS)


def accepted_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted names of the registry, across all kingdoms."""
    taxa = _open(spark, input_dir).taxa
    return filters.accepted_names(taxa).select("CD_REF", "REGNE", "RANG", "LB_NOM")


def fauna_checklist_taxa(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted animal taxa of the fauna checklist, before statuses."""
    return checklists.fauna_checklist_taxa(_open(spark, input_dir).taxa)


def flora_checklist_taxa(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted plant taxa of the flora checklist, before statuses."""
    return checklists.flora_checklist_taxa(_open(spark, input_dir).taxa)


def fauna_group_classification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Display group of each fauna checklist taxon."""
    return checklists.fauna_group_classification(_open(spark, input_dir).taxa)


def fauna_checklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """National fauna checklist with groups and national statuses."""
    return checklists.fauna_checklist(_open(spark, input_dir))


def flora_checklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """National flora checklist with national statuses."""
    return checklists.flora_checklist(_open(spark, input_dir))


def fauna_checklist_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publication position of each fauna checklist row."""
    return checklists.fauna_checklist_order(_open(spark, input_dir))


def flora_checklist_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publication position of each flora checklist row."""
    return checklists.flora_checklist_order(_open(spark, input_dir))


def pr_fauna_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional protection per former region and animal taxon."""
    return regional.pr_fauna_by_region(_open(spark, input_dir))


def pr_flora_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional protection per former region and plant taxon."""
    return regional.pr_flora_by_region(_open(spark, input_dir))


def lrr_flora_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional red list per former region and plant taxon."""
    return regional.lrr_flora_by_region(_open(spark, input_dir))


def lrr_fauna_other_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional red list of non-bird animals outside Auvergne-Rhône-Alpes."""
    return regional.lrr_fauna_other_regions(_open(spark, input_dir))


def lrr_fauna_aura(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional red list of Auvergne-Rhône-Alpes former regions, newer list applied."""
    return regional.lrr_fauna_aura(_open(spark, input_dir))


def lrr_birds_other_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registry bird red list, as breeding status, for regions without a bird patch."""
    return regional.lrr_birds_other_regions(_open(spark, input_dir))


def lrr_birds_aura(spark: SparkSession, input_dir: str) -> DataFrame:
    """AURA bird patch per AURA former region."""
    return regional.lrr_birds_aura(_open(spark, input_dir))


def lrr_birds_paca(spark: SparkSession, input_dir: str) -> DataFrame:
    """PACA bird patch for the PACA former region."""
    return regional.lrr_birds_paca(_open(spark, input_dir))


def znieff_fauna_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Natural-areas determinance of animal taxa per former region."""
    return regional.znieff_fauna_by_region(_open(spark, input_dir))


def znieff_flora_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Natural-areas determinance of plant taxa per former region."""
    return regional.znieff_flora_by_region(_open(spark, input_dir))


def department_facts_with_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Departmental plant protections with their former and current regions."""
    return regional.department_facts_with_regions(_open(spark, input_dir))


def flora_department_fragments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Labelled protection fragments per former region, department and plant taxon."""
    return regional.flora_department_fragments(_open(spark, input_dir))


def pd_flora_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Departmental plant protections rolled up per former region."""
    return regional.pd_flora_by_region(_open(spark, input_dir))


def fauna_regional_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional fauna status table, patches applied."""
    return regional.fauna_regional_statuses(_open(spark, input_dir))


def flora_regional_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional flora status table."""
    return regional.flora_regional_statuses(_open(spark, input_dir))


def region_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Former regions with their current region and departments."""
    return hierarchy.region_hierarchy(_open(spark, input_dir).territories)


def region_label_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Territory labels under which facts reach each former region, by scope."""
    return hierarchy.region_label_bridge(_open(spark, input_dir).territories)


def bird_source_routing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Source of each former region's regional red lists."""
    return hierarchy.bird_source_routing(_open(spark, input_dir).territories)


def paca_key_coercion(spark: SparkSession, input_dir: str) -> DataFrame:
    """The PACA patch's typed name ids read as numbers."""
    return patches.paca_key_coercion(_open(spark, input_dir).bird_patch_paca)


def resolve_patch_synonyms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every patch line with its accepted taxon."""
    return patches.resolve_patch_synonyms(_open(spark, input_dir))


def unresolved_patch_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patch lines whose name cannot be tied to the registry."""
    return patches.unresolved_patch_names(_open(spark, input_dir))


def duplicate_patch_taxa(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted taxa on more than one line of a patch."""
    return patches.duplicate_patch_taxa(_open(spark, input_dir))


def validate_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registry names with a missing, dangling or non-accepted accepted-name pointer."""
    inputs = _open(spark, input_dir)
    return audits.validate_registry(inputs.taxa)


def validate_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Status lines that cannot be attached to an accepted registry taxon."""
    return audits.validate_statuses(_open(spark, input_dir))


def unplaced_status_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional, departmental and determinance lines that reach no region."""
    return audits.unplaced_status_facts(_open(spark, input_dir))


def status_label_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inventory of status type labels and the misspellings the checklists miss."""
    return audits.status_label_audit(_open(spark, input_dir).statuses)


def status_summary_all_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole status table folded per taxon, type and territory."""
    return audits.status_summary_all_types(_open(spark, input_dir))


def checklist_synonym_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registry names, synonyms included, of the taxa of either checklist."""
    return audits.checklist_synonym_index(_open(spark, input_dir))


def regional_taxa_outside_checklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Taxa with regional statuses missing from their kingdom's checklist."""
    return audits.regional_taxa_outside_checklist(_open(spark, input_dir))


def taxa_without_national_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Checklist taxa without any national status."""
    return audits.taxa_without_national_status(_open(spark, input_dir))


def regional_fact_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regional red-list and protection lines per former region they reach."""
    return audits.regional_fact_scope(_open(spark, input_dir))


def znieff_fact_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determinance lines per former region they reach, departments included."""
    return audits.znieff_fact_scope(_open(spark, input_dir))


def aura_superseded_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registry red-list lines of AURA regions that the newer list replaces."""
    return audits.aura_superseded_facts(_open(spark, input_dir))


def category_levels_fauna_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Category dictionaries of the coded columns of the fauna checklist."""
    rows = checklists.fauna_checklist(_open(spark, input_dir))
    return categories.category_levels(rows, config.FAUNA_LIST_CODED)


def category_levels_regional(spark: SparkSession, input_dir: str) -> DataFrame:
    """Category dictionaries of the text columns of both regional tables."""
    inputs = _open(spark, input_dir)
    frames = []
    for dataset, table, columns in (
        ("fauna", regional.fauna_regional_values(inputs), config.FAUNA_REGION_COLUMNS),
        ("flora", regional.flora_regional_statuses(inputs), config.FLORA_REGION_COLUMNS),
    ):
        coded = [c for c in columns if c != "CD_REF"]
        frames.append(
            table.select(F.lit(dataset).alias("dataset"), *coded).unpivot(["dataset"], coded, "column", "value")
        )
    return categories.levels_of_long(frames[0].unionByName(frames[1]), ["dataset"])


def flora_regional_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publication position of each flora regional row."""
    rows = regional.flora_regional_statuses(_open(spark, input_dir))
    order = [F.col("REGION").asc(), F.col("CD_REF").asc_nulls_last()]
    return with_position(rows.select("REGION", "CD_REF"), order)


def european_csv_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """The national bird red lists rendered as the published CSV text, line by line."""
    birds = _open(spark, input_dir).bird_redlists
    return csv.european_csv(birds, [F.col("ord").asc()])


def regional_status_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and distinct taxa per dataset, former region and regional status column."""
    return audits.regional_status_counts(_open(spark, input_dir))


def registry_name_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Names whose accepted taxon changed since the release before."""
    return changes.registry_name_changes(_open(spark, input_dir).taxa, Inputs(spark, input_dir, PREVIOUS).taxa)


def checklist_release_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """What this release changes in the four published tables."""
    return changes.checklist_release_diff(_open(spark, input_dir), Inputs(spark, input_dir, PREVIOUS))


def wetland_species_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wetland-indicator column of both checklists, with the territories it holds for."""
    return species_lists.wetland_species_flags(_open(spark, input_dir))


def invasive_species_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Invasive-species column of both checklists: national status and local ones."""
    return species_lists.invasive_species_flags(_open(spark, input_dir))


def published_status_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents behind the statuses of each published taxon."""
    return citations.published_status_sources(_open(spark, input_dir))


def inherited_protections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Protections of every checklist taxon, its own or those of its nearest higher taxon."""
    return inheritance.inherited_protections(_open(spark, input_dir))


def patch_registry_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Patch lists compared with the registry statuses they replace."""
    return audits.patch_registry_comparison(_open(spark, input_dir))


def red_list_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Red List Index of each red list and group, against the release before."""
    return trends.red_list_index(_open(spark, input_dir), Inputs(spark, input_dir, PREVIOUS))
