"""Health indicators from exported files and saved report queries, and the audit of their source pages."""

from wellstrata.plans.indicators.audit import dataset_page_audit
from wellstrata.plans.indicators.export_loads import (
    export_folder_normalize,
    export_ingest_status,
    export_manifest_normalize,
)
from wellstrata.plans.indicators.exports import (
    export_file_layouts,
    export_records_unpivot,
)
from wellstrata.plans.indicators.intake import export_delivery_intake
from wellstrata.plans.indicators.reports import (
    report_table_detection,
    report_tables_reparse,
)

__all__ = [
    "dataset_page_audit",
    "export_delivery_intake",
    "export_folder_normalize",
    "export_ingest_status",
    "export_manifest_normalize",
    "export_file_layouts",
    "export_records_unpivot",
    "report_table_detection",
    "report_tables_reparse",
]
