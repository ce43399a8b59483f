"""Business vocabulary of the outreach-batch exports.

These values are part of the CRM's import format and of the tag dictionary the
exports read; changing one changes what the CRM receives.
"""

from __future__ import annotations

# The four markets the outreach exports are produced for, in report order.
MARKETS: tuple[str, ...] = ("Japan", "Peru", "Philippines", "UAE")

# Tag categories of the tag dictionary (tags.tag_category_id).
CATEGORY_COUNTRY = 1
CATEGORY_BATCH = 2
CATEGORY_REGION = 3
CATEGORY_DECISION = 4

# Record types a tag link can point at (model_tags.model_type), matched exactly.
ENTITY = "Entity"
CASE = "Case"
CONTACT = "Contact"
RECORD_TYPES: tuple[str, ...] = (ENTITY, CASE, CONTACT)

# Tag names matched exactly, whatever their category.
UNQ_REASON_TAGS: tuple[str, ...] = ("EDU", "GOV")
ON_HOLD_TAG = "Investigation On-Hold"

# Prefix that marks a tag as a batch tag when the batch state is computed.
BATCH_PREFIX = "Batch"

# Fixed labels written into the import files.
SCHEDULING_TAG = "Send Scheduled Emails"
CASE_APPROVAL_TAG = "Client Approved"
INVESTIGATION_STATUS = "Ready for Engagement"
RECIPIENT_TYPE = "Client"
RO_STATUS = "01. Notification (System)"

# Export kinds and the tail of their workbook names.
KIND_CASES = "cases"
KIND_CONTACTS = "contacts"
FILE_SUFFIX = {
    KIND_CASES: "Entities, Cases and RO.xlsx",
    KIND_CONTACTS: "Contacts.xlsx",
}

# Largest number of data rows a worksheet holds (1,048,576 rows minus the header).
MAX_SHEET_ROWS = 1_048_575

# Header row of the case import workbook, in column order, paired with the
# library's snake_case column that fills it.
CASE_IMPORT_HEADERS: tuple[tuple[str, str], ...] = (
    ("entity.id", "entity_id"),
    ("case.id", "case_id"),
    ("case.investigation_status", "case_investigation_status"),
    ("entity.account_manager", "entity_account_manager"),
    ("entity.account_managers", "entity_account_managers"),
    ("entity.account_manager_phone", "entity_account_manager_phone"),
    ("entity.account_manager_email", "entity_account_manager_email"),
    ("entity.tags", "entity_tags"),
    ("entity.years_machines_approved_for_engagement", "entity_years_machines_approved_for_engagement"),
    ("case.years_machines_approved_for_engagement", "case_years_machines_approved_for_engagement"),
    ("case.tags", "case_tags"),
    ("revenue_opportunity.recipient_type", "revenue_opportunity_recipient_type"),
    ("revenue_opportunity.status", "revenue_opportunity_status"),
    ("revenue_opportunity.invoice_item.0.product", "revenue_opportunity_invoice_item_0_product"),
    ("revenue_opportunity.invoice_item.0.term", "revenue_opportunity_invoice_item_0_term"),
    ("revenue_opportunity.invoice_item.0.quantity", "revenue_opportunity_invoice_item_0_quantity"),
    ("revenue_opportunity.ro_account_manager", "revenue_opportunity_ro_account_manager"),
    ("revenue_opportunity.effective_date", "revenue_opportunity_effective_date"),
    ("entity.total_machines", "entity_total_machines"),
    ("entity.actionable_machines", "entity_actionable_machines"),
    ("entity.case_id", "entity_case_id"),
)

# Header row of the contact import workbook.
CONTACT_IMPORT_HEADERS: tuple[tuple[str, str], ...] = (
    ("contact.id", "contact_id"),
    ("contact.tags", "contact_tags"),
)

# Header row of a client approval workbook; the first column is the case key.
APPROVAL_HEADERS: tuple[str, ...] = (
    "case.id",
    "machines_approved_for_engagement",
    "approved_machines_quantity",
    "all_time_machines",
)
