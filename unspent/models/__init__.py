"""The data model, from staging to fact tables, implemented as DataFrame transformations."""
