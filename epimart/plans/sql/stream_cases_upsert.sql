SELECT * FROM build_cases
