"""Views of the ERP: materials, routings, bills of materials and production versions."""
