('puerpera', 'hematologi', 'sind_down', 'hepatica', 'renal', 'obesidade')
