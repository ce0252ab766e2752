"""Column expressions: validation rules and UTC calendar fields."""
