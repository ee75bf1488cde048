"""Models learned with Spark ML: record matching, practice types, search yield and regions."""
