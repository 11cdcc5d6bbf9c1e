"""Field dictionaries of the update and create flows.

These values decide which feed columns land in which catalog fields, so they
must stay exactly as the shop's field layout expects. They are plain data:
callers may pass their own dictionaries to every operator that uses them.
"""

from __future__ import annotations

# Update flow: cleaned (update-dialect) feed key -> canonical field.
# Identity entries are kept out; unknown keys pass unchanged.
UPDATE_ALIASES: dict[str, str] = {
    "manufacturer_part_number": "part_number",
    "mfr_part_number": "part_number",
    "product_description": "part_description",
    "short_product_description": "short_description",
    "detailed_product_description": "detail_description",
    "stock_quantity": "quantity",
    "quantity_available": "quantity",
    "rohs_compliance": "rohs_status",
    "reach_compliance": "reach_status",
    "hts_code": "htsus_code",
    "eccn": "export_control_class_number",
    "datasheet_url": "datasheet",
    "image_attachment_url": "image_url",
}

# Canonical fields of the update flow (alias targets and identity entries).
UPDATE_FIELDS: list[str] = [
    "part_number",
    "part_description",
    "short_description",
    "detail_description",
    "quantity",
    "voltage",
    "operating_temperature",
    "supplier_device_package",
    "packaging",
    "rohs_status",
    "reach_status",
    "htsus_code",
    "export_control_class_number",
    "moisture_sensitivity_level",
    "datasheet",
    "image_url",
    "manufacturer",
]

# Update flow: source key -> meta key, in output order. A meta entry is
# emitted for every source key present in the row, empty values kept.
UPDATE_META_SOURCES: list[tuple[str, str]] = [
    ("manufacturer", "manufacturer"),
    ("leadtime", "manufacturer_lead_weeks"),
    ("image_url", "image_url"),
    ("series", "series"),
    ("quantity_available", "quantity"),
    ("quantity", "quantity"),
    ("operating_temperature", "operating_temperature"),
    ("voltage___supply", "voltage"),
    ("voltage", "voltage"),
    ("package___case", "package"),
    ("packaging", "packaging"),
    ("supplier_device_package", "supplier_device_package"),
    ("mounting_type", "mounting_type"),
    ("short_description", "short_description"),
    ("part_description", "detail_description"),
    ("reachstatus", "reach_status"),
    ("reach_status", "reach_status"),
    ("rohsstatus", "rohs_status"),
    ("rohs_status", "rohs_status"),
    ("moisturesensitivitylevel", "moisture_sensitivity_level"),
    ("moisture_sensitivity_level", "moisture_sensitivity_level"),
    ("exportcontrolclassnumber", "export_control_class_number"),
    ("export_control_class_number", "export_control_class_number"),
    ("htsuscode", "htsus_code"),
    ("htsus_code", "htsus_code"),
]

# Update flow: labels never folded into the additional-information block.
UPDATE_INFO_EXCLUDED_LABELS: list[str] = [
    "Part Title",
    "Category",
    "Product Status",
    "RF Type",
    "Topology",
    "Circuit",
    "Frequency Range",
    "Isolation",
    "Insertion Loss",
    "Test Frequency",
    "P1dB",
    "IIP3",
    "Features",
    "Impedance",
    "Voltage – Supply",
    "Operating Temperature",
    "Mounting Type",
    "Package / Case",
    "Supplier Device Package",
]

# Update flow: keys never folded into additional information besides the
# meta source keys above.
UPDATE_INFO_EXCLUDED_KEYS: list[str] = ["datasheet", "part_number", "additional_info"]

# Create flow: cleaned (create-dialect) feed key -> canonical field.
CREATE_ALIASES: dict[str, str] = {
    "manufacturer_part_number": "part_number",
    "mfr_part_number": "part_number",
    "mpn": "part_number",
    "partnumber": "part_number",
    "part_no": "part_number",
    "part#": "part_number",
    "part_#": "part_number",
    "pn": "part_number",
    "sku": "part_number",
    "mfr": "manufacturer",
    "mfg": "manufacturer",
    "brand": "manufacturer",
    "vendor": "manufacturer",
    "supplier": "manufacturer",
    "make": "manufacturer",
    "cat": "category",
    "product_category": "category",
    "categorypath": "category",
    "category_path": "category",
    "categories": "category",
    "prod_category": "category",
    "product_description": "part_description",
    "description": "part_description",
    "desc": "part_description",
    "part_desc": "part_description",
    "short_product_description": "short_description",
    "brief_description": "short_description",
    "summary": "short_description",
    "detailed_product_description": "detail_description",
    "long_description": "detail_description",
    "full_description": "detail_description",
    "extended_description": "detail_description",
    "stock_quantity": "quantity",
    "quantity_available": "quantity",
    "qty": "quantity",
    "stock": "quantity",
    "available_qty": "quantity",
    "avail_qty": "quantity",
    "inventory": "quantity",
    "in_stock": "quantity",
    "qty_available": "quantity",
    "rohs_compliance": "rohs_status",
    "rohs": "rohs_status",
    "rohscompliant": "rohs_status",
    "rohs_compliant": "rohs_status",
    "rohsstatus": "rohs_status",
    "rohs_certified": "rohs_status",
    "reach_compliance": "reach_status",
    "reach": "reach_status",
    "reachstatus": "reach_status",
    "reach_compliant": "reach_status",
    "reachcompliant": "reach_status",
    "hts_code": "htsus_code",
    "hts": "htsus_code",
    "htsuscode": "htsus_code",
    "tariff_code": "htsus_code",
    "harmonized_code": "htsus_code",
    "hs_code": "htsus_code",
    "customs_code": "htsus_code",
    "eccn": "export_control_class_number",
    "eccn_code": "export_control_class_number",
    "exportcontrolclassnumber": "export_control_class_number",
    "export_class": "export_control_class_number",
    "export_control": "export_control_class_number",
    "datasheet_url": "datasheet",
    "datasheet_url*": "datasheet",
    "datasheeturl": "datasheet",
    "datasheeturl*": "datasheet",
    "pdf_url": "datasheet",
    "spec_sheet": "datasheet",
    "specsheet": "datasheet",
    "spec_url": "datasheet",
    "documentation_url": "datasheet",
    "doc_url": "datasheet",
    "image_attachment_url": "image_url",
    "imageurl": "image_url",
    "product_image": "image_url",
    "image": "image_url",
    "photo_url": "image_url",
    "picture_url": "image_url",
    "img_url": "image_url",
    "thumbnail": "image_url",
    "product_image_url": "image_url",
    "size_/_dimension": "dimensions",
    "size_/_dimensions": "dimensions",
    "size": "dimensions",
    "package_size": "dimensions",
    "dim": "dimensions",
    "dimension": "dimensions",
    "physical_dimensions": "dimensions",
    "case_size": "dimensions",
    "voltage_-_input_(max)": "voltage",
    "voltage_-_input": "voltage",
    "voltage_max": "voltage",
    "operating_voltage": "voltage",
    "supply_voltage": "voltage",
    "voltage___supply": "voltage",
    "input_voltage": "voltage",
    "vcc": "voltage",
    "v_supply": "voltage",
    "capacitance_@_frequency": "capacitance",
    "capacitance": "capacitance",
    "cap_value": "capacitance",
    "cap": "capacitance",
    "operating_temperature": "operating_temperature",
    "temp_range": "operating_temperature",
    "temperature": "operating_temperature",
    "temp": "operating_temperature",
    "operating_temp": "operating_temperature",
    "op_temp": "operating_temperature",
    "temperature_range": "operating_temperature",
    "moisture_sensitivity_level": "moisture_sensitivity_level",
    "msl": "moisture_sensitivity_level",
    "moisturesensitivitylevel": "moisture_sensitivity_level",
    "moisture_level": "moisture_sensitivity_level",
    "mounting_type": "mounting_type",
    "mount_type": "mounting_type",
    "mount": "mounting_type",
    "mounting": "mounting_type",
    "mounting_style": "mounting_type",
    "package": "packaging",
    "package_type": "packaging",
    "packaging": "packaging",
    "pkg": "packaging",
    "case_package": "packaging",
    "package___case": "packaging",
    "termination_style": "termination_style",
    "termination": "termination_style",
    "lead_style": "termination_style",
    "lead_type": "termination_style",
    "terminal_type": "termination_style",
    "series": "series",
    "product_series": "series",
    "product_line": "series",
    "family": "series",
    "part_title": "part_title",
    "product_name": "part_title",
    "title": "part_title",
    "name": "part_title",
    "product_title": "part_title",
    "leadtime": "manufacturer_lead_weeks",
    "lead_time": "manufacturer_lead_weeks",
    "lead_weeks": "manufacturer_lead_weeks",
    "spq": "spq",
    "standard_package_qty": "spq",
    "standard_pack_qty": "spq",
    "min_qty": "spq",
    "supplier_device_package": "supplier_device_package",
    "supplier_package": "supplier_device_package",
}

# Create flow: values blanked after trimming.
CREATE_PLACEHOLDERS: list[str] = ["", "N/A", "-", "—"]

# Create flow: meta entries in output order as (meta key, source fields in
# fallback order, default). Empty entries are dropped except part number and
# manufacturer. The last entry is the additional-information block.
CREATE_META: list[tuple[str, list[str], str]] = [
    ("part_number", [], ""),
    ("manufacturer", [], ""),
    ("series", ["series"], ""),
    ("quantity", ["quantity"], "0"),
    ("short_description", ["short_description", "part_description"], ""),
    ("detail_description", ["detail_description", "part_description"], ""),
    ("reach_status", ["reach_status"], ""),
    ("rohs_status", ["rohs_status"], ""),
    ("moisture_sensitivity_level", ["moisture_sensitivity_level"], ""),
    ("export_control_class_number", ["export_control_class_number"], ""),
    ("htsus_code", ["htsus_code"], ""),
    ("datasheet", ["datasheet"], ""),
    ("datasheet_url", ["datasheet"], ""),
    ("image_url", ["image_url"], ""),
    ("operating_temperature", ["operating_temperature"], ""),
    ("voltage", ["voltage"], ""),
    ("dimensions", ["dimensions"], ""),
    ("mounting_type", ["mounting_type", "termination_style"], ""),
    ("packaging", ["packaging"], ""),
    ("capacitance", ["capacitance"], ""),
    ("spq", ["spq"], ""),
    ("manufacturer_lead_weeks", ["manufacturer_lead_weeks"], ""),
    ("supplier_device_package", ["supplier_device_package"], ""),
    ("additional_key_information", [], ""),
]

# Create flow: fields never folded into additional information.
CREATE_INFO_EXCLUDED_KEYS: list[str] = [
    "part_number",
    "manufacturer",
    "category",
    "short_description",
    "part_description",
    "detail_description",
    "datasheet",
    "image_url",
    "rohs_status",
    "reach_status",
    "htsus_code",
    "export_control_class_number",
    "moisture_sensitivity_level",
    "quantity",
    "series",
]

# Tracked catalog fields: product columns, then meta keys.
TRACKED_COLUMNS: list[str] = ["name", "sku", "description"]
TRACKED_META_KEYS: list[str] = [
    "part_number",
    "manufacturer",
    "image_url",
    "series",
    "quantity",
    "operating_temperature",
    "voltage",
    "package",
    "supplier_device_package",
    "mounting_type",
    "short_description",
    "detail_description",
    "reach_status",
    "rohs_status",
    "moisture_sensitivity_level",
    "export_control_class_number",
    "htsus_code",
    "spq",
    "datasheet_url",
    "series_url",
    "additional_key_information",
]

# Default markers of the URL guards: a distributor mirror whose links must
# not be copied into the shop, and the shop's own datasheet bucket.
DEFAULT_MIRROR_MARKER = "mirror-dist"
DEFAULT_BUCKET_MARKER = "cedarline-store-assets"

# Base address of repaired datasheet links.
DEFAULT_DATASHEET_BASE = "https://files.example-shop.test/datasheets/"

# Rows per bulk request and per progress batch.
DEFAULT_BATCH_SIZE = 20

# Similarity floors of the fuzzy tiers.
TAXONOMY_FLOOR = 0.4
STORE_FLOOR = 0.5
MANUFACTURER_FLOOR = 0.7
