"""Serving layer: published views, ad-hoc SQL, exports, dashboards and reports."""
