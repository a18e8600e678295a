"""Column expressions: lenient numbers held as text, coded labels (damage
levels, VINs, age bands, charge text, test results) and UTC calendar fields."""
