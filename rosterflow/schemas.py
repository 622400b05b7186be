"""Field lists, column ownership and vocabularies of the roster data model.

Everything here is configuration: the operators take these lists as defaults,
so the same jobs can reconcile any person-and-household roster whose export
uses a different layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 47 export columns, as header names reduced to snake case.
EXPORT_COLUMNS = [
    "full_name", "head_of_house_and_spouse", "preferred_name", "individual_e_mail",
    "individual_phone", "address_street_1", "address_city", "address_state_or_province",
    "address_postal_code", "gender", "birthplace", "spouse_name", "callings",
    "callings_with_date_sustained", "temple_recommend_type", "temple_recommend_status",
    "class_assignment", "ministering_brothers", "ministering_sisters", "mission_country",
    "mission_language", "priesthood_office", "priesthood", "seminary_status",
    "endowment_status", "birth_date_1_jan_1990", "marriage_date", "confirmation_date",
    "move_in_date", "ordination_date", "sealing_to_spouse", "endowment_date",
    "baptism_date", "temple_recommend_expiration_date", "is_single", "has_children",
    "is_born_in_covenant", "is_convert", "is_sealed_to_current_spouse",
    "is_sealed_to_parents", "is_sealed_to_a_prior_spouse", "is_attending_seminary",
    "potential_seminary_student", "is_returned_missionary", "is_married", "is_widowed",
    "is_divorced",
]

# Export yes/no columns (13) and date columns (9), by export column name.
EXPORT_FLAG_COLUMNS = [
    "is_single", "has_children", "is_born_in_covenant", "is_convert",
    "is_sealed_to_current_spouse", "is_sealed_to_parents", "is_sealed_to_a_prior_spouse",
    "is_attending_seminary", "potential_seminary_student", "is_returned_missionary",
    "is_married", "is_widowed", "is_divorced",
]
EXPORT_DATE_COLUMNS = [
    "birth_date_1_jan_1990", "marriage_date", "confirmation_date", "move_in_date",
    "ordination_date", "sealing_to_spouse", "endowment_date", "baptism_date",
    "temple_recommend_expiration_date",
]

# The 43 export-owned member fields in fingerprint order, each with
# (kind, export column it is read from). kind is text, date, flag or derived.
MEMBER_FIELD_SOURCES = [
    ("preferred_name", "text", "preferred_name"),
    ("individual_email", "text", "individual_e_mail"),
    ("individual_phone", "text", "individual_phone"),
    ("address", "text", "address_street_1"),
    ("city", "text", "address_city"),
    ("state", "text", "address_state_or_province"),
    ("zip", "text", "address_postal_code"),
    ("gender", "text", "gender"),
    ("birth_date", "date", "birth_date_1_jan_1990"),
    ("birthplace", "text", "birthplace"),
    ("spouse_name", "text", "spouse_name"),
    ("marriage_date", "date", "marriage_date"),
    ("is_single", "flag", "is_single"),
    ("marital_status", "derived", None),
    ("callings", "text", "callings"),
    ("callings_with_dates", "text", "callings_with_date_sustained"),
    ("temple_recommend_type", "text", "temple_recommend_type"),
    ("temple_recommend_status", "text", "temple_recommend_status"),
    ("temple_recommend_expiration", "date", "temple_recommend_expiration_date"),
    ("class_assignment", "text", "class_assignment"),
    ("confirmation_date", "date", "confirmation_date"),
    ("has_children", "flag", "has_children"),
    ("is_born_in_covenant", "flag", "is_born_in_covenant"),
    ("is_convert", "flag", "is_convert"),
    ("is_sealed_to_current_spouse", "flag", "is_sealed_to_current_spouse"),
    ("is_sealed_to_parents", "flag", "is_sealed_to_parents"),
    ("is_sealed_to_prior_spouse", "flag", "is_sealed_to_a_prior_spouse"),
    ("ministering_brothers", "text", "ministering_brothers"),
    ("ministering_sisters", "text", "ministering_sisters"),
    ("mission_country", "text", "mission_country"),
    ("mission_language", "text", "mission_language"),
    ("priesthood_office", "text", "priesthood_office"),
    ("priesthood", "text", "priesthood"),
    ("move_in_date", "date", "move_in_date"),
    ("ordination_date", "date", "ordination_date"),
    ("sealing_to_spouse", "date", "sealing_to_spouse"),
    ("seminary_status", "text", "seminary_status"),
    ("is_attending_seminary", "flag", "is_attending_seminary"),
    ("potential_seminary_student", "flag", "potential_seminary_student"),
    ("endowment_date", "date", "endowment_date"),
    ("endowment_status", "text", "endowment_status"),
    ("baptism_date", "date", "baptism_date"),
    ("is_returned_missionary", "flag", "is_returned_missionary"),
]
MEMBER_FIELDS = [name for name, _, _ in MEMBER_FIELD_SOURCES]

# Fingerprint order: the 43 member fields, then the household name.
FINGERPRINT_FIELDS = MEMBER_FIELDS + ["household_name"]

_KIND_TYPES = {
    "text": T.StringType(), "derived": T.StringType(),
    "date": T.DateType(), "flag": T.BooleanType(),
}
MEMBER_FIELD_TYPES = {name: _KIND_TYPES[kind] for name, kind, _ in MEMBER_FIELD_SOURCES}

# Stored members: identity and link columns, the 43 fields, then app-owned columns.
MEMBER_COLUMNS = (
    ["id", "household_id", "full_name", "original_full_name"]
    + MEMBER_FIELDS
    + ["lcr_status", "lcr_last_seen_at", "is_non_member", "latitude", "longitude",
       "updated_at", "notes"]
)
HOUSEHOLD_COLUMNS = [
    "id", "household_name", "address", "city", "state", "zip", "activity_status",
    "prior_activity_status", "latitude", "longitude", "updated_at",
]
ADDRESS_COLUMNS = ["address", "city", "state", "zip"]

# Contact fields that local edits may change and that the export confirms.
CONTACT_FIELDS = ["individual_phone", "individual_email", "address", "city", "state", "zip"]

CONTACT_CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("changed_by", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("synced_to_lcr", T.BooleanType()),
    T.StructField("synced_at", T.TimestampType()),
    T.StructField("synced_by", T.StringType()),
])

# Household activity statuses, in declared order.
HOUSEHOLD_STATUSES = [
    "Active", "Less Active", "Not Active", "Unknown", "Do NOT Contact",
    "Do NOT Contact - Hostile", "Moved Out", "Check for Moved Out",
]
FLAGGED_STATUS = "Check for Moved Out"

# Member statuses, in declared order.
MEMBER_STATUSES = [
    "active", "active_ready_to_serve", "active_serving", "active_hold", "less_active",
    "not_active_contact_ok", "unknown", "do_not_contact", "do_not_contact_hostile",
    "check_for_moved_out", "moved_out", "deceased", "on_mission", "name_removed",
    "name_removal_requested",
]
# Statuses that already explain absence from a pull.
TERMINAL_STATUSES = ["deceased", "moved_out", "name_removed", "on_mission", "name_removal_requested"]

# Display labels of member statuses.
MEMBER_STATUS_LABELS = {
    "active": "Active",
    "active_ready_to_serve": "Active - Ready to Serve",
    "active_serving": "Active - Serving",
    "active_hold": "Active - Hold",
    "less_active": "Less-Active",
    "not_active_contact_ok": "Not Active - Contact OK",
    "unknown": "Unknown",
    "do_not_contact": "Do NOT Contact",
    "do_not_contact_hostile": "Do NOT Contact - Hostile",
    "check_for_moved_out": "Check for Moved Out",
    "moved_out": "Moved Out",
    "deceased": "Deceased",
    "on_mission": "On Mission",
    "name_removed": "Name Removed",
    "name_removal_requested": "Name Removal Requested",
}

# Legacy status values and their current replacements.
LEGACY_HOUSEHOLD_STATUSES = {
    "Active - Serving": "Active",
    "Active - Ready to Serve": "Active",
    "Active - Hold": "Active",
    "Less-Active": "Less Active",
    "Not Active - Contact OK": "Not Active",
    "Not Active - Unknown": "Unknown",
}
LEGACY_MEMBER_STATUSES = {"not_active_unknown": "unknown"}

# Calling assignment workflow statuses, in declared order.
ASSIGNMENT_STATUSES = [
    "Discussing", "Proposed", "Approved", "Extended", "Accepted", "Sustained",
    "Set Apart", "Active", "On Hold", "Pending Release", "Released", "Declined",
    "Withdrawn",
]

# Roles and their permission levels (1 is the most privileged).
ROLE_LEVELS = {
    "bishop": 1,
    "rs_president": 2, "eq_president": 2,
    "bishopric": 3, "exec_sec": 3, "ward_clerk": 3,
    "org_president": 4,
    "ward_council": 5,
}
ROLES = list(ROLE_LEVELS)

# Visit sensitivity markers and the most permissive level that may see them.
SENSITIVITY_LEVELS = {"bishop_only": 1, "leadership": 2, "bishopric": 3, "ward_council": 5}

TASK_PRIORITIES = ["Low", "Medium", "High", "Urgent"]
TASK_STATUSES = ["Not Started", "In Progress", "Completed", "Abandoned"]
VISIT_TYPES = [
    "Home Visit", "Phone Call", "Text Message", "In-Person Meeting", "Email",
    "Sacrament", "Interview", "Other",
]

# Presidency callings hidden from organisation presidents of the same organisation.
PRESIDENT_CALLINGS = [
    "Relief Society President", "Elders Quorum President", "Sunday School President",
    "Young Women President", "Primary President",
]

# Name of the group that can hold an interview instead of one person.
INTERVIEW_GROUP = "bishopric"
