"""The jobs: national families, checklists, regional tables, patches, audits and release runs."""
