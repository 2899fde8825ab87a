"""Portal jobs: list queries and batch changes to the content and catalog tables."""

from wellstrata.plans.portal.categories import catalog_orphan_check
from wellstrata.plans.portal.content_changes import (
    content_bulk_import,
    content_upsert_by_url,
)
from wellstrata.plans.portal.content_lists import (
    admin_content_list,
    content_list_page,
    content_topic_filter,
    home_latest_contents,
)
from wellstrata.plans.portal.menus import application_menu, category_menu
from wellstrata.plans.portal.publishing import article_portal_publish
from wellstrata.plans.portal.registration import resource_register_upsert
from wellstrata.plans.portal.resource_lists import (
    admin_resource_list,
    portal_counters,
    public_resource_pages,
    resource_list_page,
)

__all__ = [
    "home_latest_contents",
    "content_list_page",
    "content_topic_filter",
    "admin_content_list",
    "resource_list_page",
    "public_resource_pages",
    "admin_resource_list",
    "application_menu",
    "category_menu",
    "portal_counters",
    "catalog_orphan_check",
    "content_bulk_import",
    "content_upsert_by_url",
    "resource_register_upsert",
    "article_portal_publish",
]
